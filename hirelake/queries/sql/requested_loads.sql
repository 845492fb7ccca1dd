SELECT * FROM feed_loads
