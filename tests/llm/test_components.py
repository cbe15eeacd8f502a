import random

from tessera.llm.near_duplicates import components, merged


def plain(links):
    """Each node's least reachable node, by repeated passes over the links."""
    least = {node: node for link in links for node in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def table(spark, links):
    return spark.createDataFrame([(bytes([a]), bytes([b])) for a, b in links], "a binary, b binary")


def found(groups):
    rows = [(r["node"][0], r["component"][0]) for r in groups.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_components_after_further_links_equal_those_of_all_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(30)]
    further = [(draw.randrange(80), draw.randrange(80)) for _ in range(15)] + [links[0]]
    links, further = ([(a, b) for a, b in some if a != b] for some in (links, further))
    groups = components(table(spark, links))
    assert found(groups) == plain(links)
    assert found(merged(groups, table(spark, further))) == plain(links + further)
    assert found(merged(groups, table(spark, links[:1]))) == plain(links)
