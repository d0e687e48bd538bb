"""DataFrame operators: grants, accounts, audit analyses, authorization
decisions, recommendations, metrics, the recommender model and role mining."""
