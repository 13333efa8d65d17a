"""Generation of valid synthetic item requests, each determined only by its ``seq`` and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inclusive upper bounds. Prices are whole numbers from 1; taxes are multiples of 0.01 from 0.01.
MAX_PRICE = 10_000
MAX_TAX_HUNDREDTHS = 35

# Vocabulary for generated names and descriptions.
STYLES = (
    "antique bold bright classic coastal compact curved modern simple sturdy".split()
)
MATERIALS = "ash birch brass bronze cotton enamel granite leather linen wool".split()
PRODUCT_TYPES = (
    "bowl candle clock cushion frame hook jar mat mug pitcher rug teapot".split()
)
ROOMS = "bedroom cellar garage hallway office pantry patio porch studio".split()


def generate_requests(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate ``count`` requests, with ``seq`` starting at 1."""
    return _build_requests(spark.range(1, count + 1).toDF("seq"), seed)


def stream_generated_requests(
    spark: SparkSession, rows_per_batch: int = 1, seed: int = 0
) -> DataFrame:
    """Generate the same requests as an unbounded stream, with ``rows_per_batch`` rows per trigger.

    The offset is stored in the consuming query's checkpoint, so a restart resumes at the next
    ``seq``. ``streaming.producer`` runs it at a fixed rate, by default one request every five seconds.
    """
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    return _build_requests(rate_df.select((F.col("value") + 1).alias("seq")), seed)


def _build_requests(seq_df: DataFrame, seed: int) -> DataFrame:
    def random_int(salt: str, max_value: int) -> Column:
        """Return a uniform integer from 1 to ``max_value``. Different salts give independent values."""
        return F.pmod(F.xxhash64(F.lit(f"{seed} {salt}"), "seq"), F.lit(max_value)) + 1

    def random_word(salt: str, choices: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(choices)), random_int(salt, len(choices)).cast("int")
        )

    name_parts = [
        random_word("style", STYLES),
        random_word("material", MATERIALS),
        random_word("thing", PRODUCT_TYPES),
    ]
    model_code = F.lower(F.conv(random_int("model", 36**7).cast("string"), 10, 36))
    description = F.format_string(
        "This %s %s %s suits any %s.", *name_parts, random_word("place", ROOMS)
    )
    return seq_df.select(
        "seq",
        F.concat_ws("-", *name_parts, model_code).alias("item_name"),
        description.alias("description"),
        random_int("price", MAX_PRICE).cast("double").alias("price"),
        (random_int("tax", MAX_TAX_HUNDREDTHS) / 100).alias("tax"),
    )
