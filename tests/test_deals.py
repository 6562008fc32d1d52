import numpy as np
import pyarrow as pa

from donorkeep.models import arrays, scoring
from donorkeep.shipping import ship_package
from tests.support import assert_same_rows


def test_replicated_buckets_match_rows_and_random_draws_of_exploded_shuffle(spark):
    def permute_bucket(bucket, rng):
        permuted = bucket.take(rng.permutation(len(bucket))).select(["id", "value"])
        return pa.table(
            {"deck": bucket["deck"][:1], "drawn": [str(permuted.to_pylist())]}
        )

    ship_package(spark)
    input_df = spark.range(2000, numPartitions=3).selectExpr(
        "string(id)",
        "if(id % 9 = 0, null, id / 7) as value",
        "array(int(id % 97), int(100 + id % 89)) as decks",
    )
    exploded_df = input_df.selectExpr("id", "value", "explode(decks) as deck")
    schema = "deck int, drawn string"
    expected_df = scoring.map_buckets(exploded_df, 200, "id", permute_bucket, schema, 1)
    assert_same_rows(
        scoring.map_replicated_buckets(input_df, 200, "id", permute_bucket, schema, 1),
        expected_df,
    )
