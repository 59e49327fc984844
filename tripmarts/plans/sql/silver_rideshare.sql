SELECT * FROM silver_rideshare
