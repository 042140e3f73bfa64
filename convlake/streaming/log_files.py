"""Following raw training logs while they are being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlake.functions import logs as pat
from convlake.sources.growing_files import LINES, STRETCH, GrowingFiles
from convlake.streaming.sinks import BatchTable, run_available


def follow_log_files(spark: SparkSession, folder: str, work: str, stretch: int = STRETCH) -> DataFrame:
    """Each loss point of the ``.log`` files below a folder once, with its line number and the byte at which its line begins.

    Lines end at line feeds only. Run it again with the same ``work`` folder and it reads what the files have gained.

    A task numbers the lines of its own stretch of a file. The last line of each stretch is stored with the count, so that the
    stretches before it give every point its place in the file.
    """
    spark.dataSource.register(GrowingFiles)
    kept = spark.createDataFrame([], f"{LINES}, loss double").drop("line").schema
    read = BatchTable(spark, f"{work}/read", kept)
    points = BatchTable(spark, f"{work}/points", spark.createDataFrame([], "log_path string, line_no long, start_byte long, loss double").schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last = F.col("no") == F.col("lines")
        found = batch.withColumn("loss", pat.loss_point("line")).drop("line").where(F.col("loss").isNotNull() | last)
        read.write(found.withColumn("part", F.when(last, "last").otherwise("within")), batch_id)
        new = read.read().where(F.col("batch") == batch_id)
        before = Window.partitionBy("path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        ends = read.read().where((F.col("part") == "last") & (F.col("batch") <= batch_id)).join(new.select("path").distinct(), "path", "left_semi")
        places = ends.select("path", "stretch", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
        placed = new.where("loss is not null").join(places, ["path", "stretch"])
        points.write(placed.select(F.col("path").alias("log_path"), (F.col("before") + F.col("no")).alias("line_no"), "start_byte", "loss", F.lit("all").alias("part")), batch_id)

    lines = spark.readStream.format("growing_files").option("path", folder).option("suffix", ".log").option("stretch", str(stretch)).load()
    run_available(lines.writeStream.foreachBatch(on_batch), f"{work}/_checkpoints/files")
    return points.read().drop("batch", "part")
