"""Power-plant sensor readings that arrive as spreadsheet workbooks."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import key_split
from tessera.functions.parsing import is_blank
from tessera.session import work_root
from tessera.sources.tables import load
from tessera.sources.workbooks import stack_cells, stack_sheets, typed_cells

SHEETS = [f"Sheet{i}" for i in range(1, 6)]
#: Air temperature, exhaust vacuum, air pressure, humidity and power output.
READING = T.StructType([T.StructField(name, T.DoubleType()) for name in ("AT", "V", "AP", "RH", "PE")])


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "workbooks").select(F.col("workbook_id").alias("workbook"), "content")


def workbook_sheet_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading on the five reading sheets of every workbook, with its workbook id and sheet.

    Cells that hold no number are NULL, and blank rows are no readings. Readings that stand on several sheets are
    kept on each.
    """
    stacked = stack_sheets(_files(spark, data_dir), SHEETS, READING)
    return stacked.withColumnRenamed("workbook", "workbook_id").drop("row")


def workbook_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook and measurement, how many cells arrive empty, unreadable, or as text that holds a number.

    Columns: workbook_id, file_name, measurement, readings (on all sheets), missing, unreadable, text_numbers.
    Every workbook has a row for each measurement, also one without readings.
    """
    names = READING.fieldNames()
    cells = stack_cells(_files(spark, data_dir), SHEETS, names)
    found = typed_cells(cells.withColumns({f"{n}_cell": F.col(n) for n in names}), READING)
    counts = [F.count(F.lit(1)).alias("readings")]
    for n in names:
        blank = is_blank(f"{n}_cell")
        counts.append(F.struct(
            F.lit(n).alias("measurement"),
            F.count_if(blank).alias("missing"),
            F.count_if(~blank & F.col(n).isNull()).alias("unreadable"),
            F.count_if(F.col(n).isNotNull() & F.array_contains("stored_as_text", n)).alias("text_numbers"),
        ).alias(n))
    per_book = found.groupBy(F.col("workbook").alias("workbook_id")).agg(*counts)
    books = load(spark, data_dir, "workbooks").select("workbook_id", "file_name").join(per_book, "workbook_id", "left")
    none = F.lit(0).cast("bigint")
    each = [F.coalesce(n, F.struct(F.lit(n).alias("measurement"), *[none.alias(c) for c in ("missing", "unreadable", "text_numbers")])) for n in names]
    rows = books.select("workbook_id", "file_name", F.coalesce("readings", none).alias("readings"), F.explode(F.array(*each)).alias("m"))
    return rows.select("workbook_id", "file_name", "m.measurement", "readings", "m.missing", "m.unreadable", "m.text_numbers")


def power_output_regression(spark: SparkSession, data_dir: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Power output by least squares from the four other measurements, judged on workbooks that the fit hasn't seen.

    Equal readings count once, under their lowest workbook id, so none stands on both sides. Returns (metric, value):
    n_train, n_test, the intercept and coefficients, and mse, rmse and r2 on the test readings. What can't be
    worked out for want of readings is NULL.
    """
    work_root(spark)
    *inputs, output = names = READING.fieldNames()
    readings = workbook_sheet_stack(spark, data_dir).dropna(subset=names).groupBy(*names).agg(F.min("workbook_id").alias("workbook_id"))
    sides = readings.withColumn("side", key_split(seed, train_fraction, "workbook_id")).checkpoint()
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(sides)
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    n_train = train.count()
    report = {"n_train": float(n_train)}
    if n_train:
        model = LinearRegression(labelCol=output, solver="normal", regParam=0.0).fit(train)
        report |= {"intercept": model.intercept} | dict(zip(inputs, map(float, model.coefficients)))
        scored = model.transform(test)
    else:
        report |= dict.fromkeys(["intercept", *inputs])
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    error = F.col(output) - F.col("prediction")
    judged = scored.agg(F.count(F.lit(1)), F.avg(error * error), F.var_pop(output)).first()
    n_test, mse, spread = judged
    report |= {"n_test": float(n_test), "mse": mse, "rmse": None if mse is None else mse**0.5}
    report["r2"] = None if mse is None or not spread else 1 - mse / spread
    return spark.createDataFrame(list(report.items()), "metric string, value double")
