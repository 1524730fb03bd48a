SELECT * FROM {{hourly_sentiment}}
