SELECT * FROM silver_yellow
