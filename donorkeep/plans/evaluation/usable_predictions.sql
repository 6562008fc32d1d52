-- NaN is tested by name: Parquet statistics overlook it, and DuckDB drops a range test that they satisfy.
SELECT DISTINCT * FROM past_predictions
WHERE outcome IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
