"""Schemas and fixed texts shared by every job."""

from pyspark.sql import types as T

# Text a harvested record carries when its detail body has no description key.
DEFAULT_DESCRIPTION = "No description available"
# Text a harvest that keeps failed lookups gives those records.
FAILED_DESCRIPTION = "Failed to retrieve description"

PLATFORMS_TYPE = T.ArrayType(
    T.StructType([T.StructField("platform", T.StructType([T.StructField("name", T.StringType())]))])
)
GENRES_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# The eleven fields a harvest keeps from a detail body.
RAW_RECORD_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("released", T.StringType()),
    T.StructField("background_image", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("metacritic", T.LongType()),
    T.StructField("playtime", T.LongType()),
    T.StructField("parent_platforms", PLATFORMS_TYPE),
    T.StructField("genres", GENRES_TYPE),
    T.StructField("description", T.StringType()),
]
RAW_RECORD_SCHEMA = T.StructType(RAW_RECORD_FIELDS)
RAW_RECORD_COLUMNS = [f.name for f in RAW_RECORD_FIELDS]

# Column a JSON parse fills with the input text when the input does not fit the schema.
CORRUPT_COLUMN = "_corrupt_record"
RAW_RECORD_PARSE_SCHEMA = T.StructType(RAW_RECORD_FIELDS + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# One element of a listing page's results array, read leniently field by field.
LISTING_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("metacritic", T.LongType()),
        T.StructField("playtime", T.LongType()),
        T.StructField("parent_platforms", PLATFORMS_TYPE),
        T.StructField("genres", GENRES_TYPE),
    ]
)

# The stored catalogue: one flat row per game id.
STORED_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("datereleased", T.StringType()),
    T.StructField("yearreleased", T.StringType()),
    T.StructField("background_image", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("metacritic", T.LongType()),
    T.StructField("playtime", T.LongType()),
    T.StructField("platforms", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("description", T.StringType()),
]
STORED_SCHEMA = T.StructType(STORED_FIELDS)
STORED_COLUMNS = [f.name for f in STORED_FIELDS]
