"""Sales, retention, routes, price levels and sensor readings against SQL or plain versions."""

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from conftest import DATA_ROOT

from tessera.operators.graph import shortest_paths
from tessera.plans import flights, readings, reviews
from tessera.sources.workbooks import sheet_cells

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]
MEASURES = ["AT", "V", "AP", "RH", "PE"]


def plain_routes(legs):
    """Dijkstra's algorithm from every place."""
    out, found = defaultdict(list), {}
    for (a, b), miles in legs.items():
        out[a].append((b, miles))
    for start in list(out):
        done, queue = {}, [(0, 0, start)]
        while queue:
            miles, n, at = heapq.heappop(queue)
            if at not in done:
                done[at] = miles, n
                for to, more in out[at]:
                    heapq.heappush(queue, (miles + more, n + 1, to))
        found |= {(start, to): cost for to, cost in done.items() if to != start}
    return found


def test_routes_are_the_shortest(spark, sf0001):
    flown = pd.read_parquet(f"{sf0001}/flights.parquet").query("distance > 0 and origin != dest")
    want = plain_routes(flown.groupby(["origin", "dest"]).distance.min().to_dict())
    got = flights.airport_shortest_routes(spark, sf0001).collect()
    assert len(got) == len(want) and {(r.src, r.dst): (r.miles, r.legs) for r in got} == want


def test_equally_short_paths_take_the_fewest_edges(spark):
    legs = {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("a", "d"): 3, ("d", "a"): 9, ("a", "a"): 1, ("x", "y"): 2}
    edges = spark.createDataFrame([(*pair, n) for pair, n in legs.items()], "src string, dst string, length bigint")
    del legs["a", "a"]
    assert {(r.src, r.dst): (r.length, r.edges) for r in shortest_paths(edges).collect()} == plain_routes(legs)
    assert shortest_paths(edges.where("false")).count() == 0


def test_cell_errors_add_up(spark):
    data_dir = DIRS[0]
    want = {}
    for book in pd.read_parquet(f"{data_dir}/workbooks.parquet").itertuples():
        counts = {m: [0, 0, 0, 0] for m in MEASURES}
        for _, (header, *rows) in sheet_cells(book.content, ["Sheet1", "Sheet2", "Sheet3", "Sheet4", "Sheet5"]):
            for row in rows:
                if any(text and text.strip() for text, _ in row):
                    cells = dict(zip((text.strip() for text, _ in header), row))
                    for m, n in counts.items():
                        text, as_text = cells.get(m, (None, False))
                        blank, number = not (text and text.strip()), pd.notna(pd.to_numeric(text, errors="coerce"))
                        n[0] += 1
                        n[1] += blank
                        n[2] += not blank and not number
                        n[3] += not blank and number and as_text
        want |= {(book.workbook_id, book.file_name, m): tuple(n) for m, n in counts.items()}
    got = readings.workbook_cell_errors(spark, data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    assert all(sum(n[i] for n in want.values()) for i in range(4))


def test_power_output_equals_least_squares(spark):
    stacked = readings.workbook_sheet_stack(spark, DIRS[0])
    rows = stacked.dropna().groupBy(*MEASURES).agg({"workbook_id": "min"}).toDF(*MEASURES, "book")
    rows = rows.selectExpr("*", "conv(left(md5(concat('42:', book)), 8), 16, 10) / pow(2, 32) AS u").toPandas()
    train, test = rows[rows.u < 0.8], rows[rows.u >= 0.8]
    design = lambda part: np.column_stack([np.ones(len(part)), part[MEASURES[:4]]])
    weights = np.linalg.lstsq(design(train), train.PE, rcond=None)[0]
    errors = test.PE - design(test) @ weights
    mse = (errors**2).mean()
    want = dict(zip(["intercept", *MEASURES[:4]], weights)) | {"n_train": len(train), "n_test": len(test)}
    want |= {"mse": mse, "rmse": mse**0.5, "r2": 1 - mse / test.PE.var(ddof=0)}
    got = {r.metric: r.value for r in readings.power_output_regression(spark, DIRS[0]).collect()}
    assert got == pytest.approx(want, rel=1e-6) and len(test) > 0
