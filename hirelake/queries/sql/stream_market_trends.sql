SELECT * FROM market_trends
