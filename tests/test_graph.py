import random

from tessera.operators.graph import connected_components


def brute(pairs):
    label = {v: v for p in pairs for v in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_brute_force(spark):
    rnd = random.Random(4)
    path = list(range(1000, 1400))
    rnd.shuffle(path)  # one chain of 400 vertices in random order
    pairs = list(zip(path, path[1:])) + [(rnd.randrange(300), rnd.randrange(300)) for _ in range(130)] + [(5000, 5000 + i) for i in range(1, 200)]
    pairs = [p for p in pairs if p[0] != p[1]]
    got = connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r["v"]: r["component"] for r in got} == brute(pairs)
    assert len(got) == len({v for p in pairs for v in p})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
