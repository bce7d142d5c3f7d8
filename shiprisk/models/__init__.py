"""Late-delivery model: training rows, seeded splits, the random-forest
pipeline, tuning, persistence and scoring with Spark MLlib."""
