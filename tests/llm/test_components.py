"""Connected components, on small graphs made up for the tests."""

import re

from orderlens.llm.components import components


def test_chains_that_take_many_rounds_keep_small_plans(spark, capsys):
    edges = [(k, k + 1) for k in range(60)] + [(1000, 1001), (1001, 1001)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^ ]+)", capsys.readouterr().out)
    assert sizes and max(float(size) for size in sizes) < 1e20
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(61)} | {(1000, 1000), (1001, 1000)}
