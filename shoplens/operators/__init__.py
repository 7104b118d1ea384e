"""DataFrame-to-DataFrame operators: modelling, quality, revenue, returns, customers,
profiles, web traffic, dashboard data, prediction and distributed order statistics."""
