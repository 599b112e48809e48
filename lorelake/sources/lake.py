"""Ad-hoc SQL over files in the data lake."""

from pyspark.sql import DataFrame, SparkSession


def query_files(
    spark: SparkSession, sql: str, file_format: str = "parquet", **paths: str
) -> DataFrame:
    """Run ``sql``, binding each ``{name}`` placeholder to the files at the path passed under that name.

    No tables or views are left in the catalog. For example::

        query_files(spark, "SELECT count(*) FROM {edges}", edges="s3a://lake/gold/relations")
    """
    if not paths:
        return spark.sql(sql)
    # Spark treats all braces as placeholders, so escape literal ones in patterns such as ``[0-9]{2}``.
    template = sql.replace("{", "{{").replace("}", "}}")
    for name in paths:
        template = template.replace("{{" + name + "}}", "{" + name + "}")
    reader = spark.read.format(file_format).option("header", True)
    return spark.sql(
        template, **{name: reader.load(path) for name, path in paths.items()}
    )
