"""Row-level and aggregate column expressions. None of them triggers a Spark job."""
