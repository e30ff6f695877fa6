"""Models trained on posts: hashtag suggestion, topics, term similarity, author segments and volume forecasts."""
