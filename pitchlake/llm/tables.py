"""Read the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.filesystem import Folder

# Text processing is expensive per byte, so even this little input justifies a separate task.
BYTES_PER_TASK = 2**20
ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet`. The available tables are:

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic
    benchmark   item_id, text
    pages       page_id, url, html
    embeddings  vec_id, embedding

    A single small documents file is repartitioned across the cores because it often has just one row group, which
    a scan cannot split.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if table_name != "documents" or len(df.inputFiles()) > 1:
        return df
    size_bytes = Folder(spark, path).size()
    n_partitions = min(size_bytes // BYTES_PER_TASK, parallelism)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else df
    )
