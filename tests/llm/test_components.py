from eventflow.llm.components import connected_components


def test_long_chains_cycles_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = [*chain, *star, (1, 2), (2, 3), (3, 1), (7, 7), (1, 2), (259, 4)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {i: 4 for i in range(200, 260)} | {5: 4, 2: 1, 3: 1}
    assert {n: c for n, c in got.items() if n != c} == want


def test_no_links(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
