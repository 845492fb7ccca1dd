SELECT * REPLACE ('full' AS requested_mode) FROM feed_loads
