"""Compare the distributed operators with brute-force implementations on skewed inputs."""

import random
import statistics
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from erario.operators import graphs, ordering, similarity, spelling
from tests.support.compare import sort_rows, values
from tests.support.tables import make_df


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("hhhhab"), turn, rng.choice([None, *range(50)]))
        for turn in range(400)
    ]
    value_col = F.col("value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result_df = ordering.aggregate_preceding(
            make_df(spark, rows, "body string, turn int, value int"),
            ["body"],
            [F.desc("turn")],
            total=ordering.running_sum(value_col),
            least=ordering.running_min(value_col),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = []
    for body, turn, value in rows:
        preceding = [v for b, t, v in rows if b == body and t > turn and v is not None]
        expected.append(
            (body, turn, value, sum(preceding), min(preceding, default=None))
        )
    assert values(result_df) == sort_rows(expected)


def test_consecutive_runs_are_merged_across_blocks(spark):
    rng = random.Random(5)
    positions = {
        kind: [n for n in range(200) if rng.random() < density]
        for kind, density in [("a", 0.9), (None, 0.5)]
    }
    expected = []
    for kind, numbers in positions.items():
        for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0]):
            run = [number for _, number in run]
            expected.append((kind, len(run), run[0], run[-1]))
    df = make_df(
        spark,
        [(kind, n) for kind, numbers in positions.items() for n in numbers],
        "kind string, n int",
    )
    assert values(
        ordering.merge_consecutive(df, ["kind"], "n", F.col("n"), block_size=4)
    ) == sort_rows(expected)


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(120_000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(1_001)],
        "split": [-5.0] * 500 + [9.0] * 500,
        "one": [0.25],
    }
    df = make_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x double",
    )
    expected = [(name, len(xs), statistics.median(xs)) for name, xs in groups.items()]
    assert values(ordering.exact_medians(df, ["name"], F.col("x"))) == sort_rows(
        expected
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(200, 260)]
    nodes_df = make_df(spark, [(n,) for n in range(260)], "node int")
    actual = values(
        graphs.connected_components(nodes_df, make_df(spark, edges, "a int, b int")),
        "component",
        "node",
    )
    components = {
        frozenset(node for _, node in members)
        for _, members in groupby(actual, lambda row: row[0])
    }
    assert components == reference_connected_components(range(260), edges)


HIERARCHIES = {
    "no links": {},
    "a long chain and a hub": {n: n + 1 for n in range(20)}
    | dict.fromkeys(range(30, 60), 7)
    | {20: 20},
    "cycles with tails": {n: (n + 1) % 11 for n in range(11)}
    | {n: n - 7 for n in range(11, 50)}
    | {50: 51, 51: 50},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_counts_every_member_once(spark, parents):
    rng = random.Random(7)
    rows = [
        (node, year, rng.randint(1, 99))
        for node in range(60)
        for year in (1, 2)
        if rng.random() < 0.4
    ]
    expected = {}
    for member, year, amount in rows:
        path = [member]
        while parents.get(path[-1], member) not in path:
            path.append(parents[path[-1]])
        for hops, node in enumerate(path):
            total, depth = expected.get((node, year), (0, 0))
            expected[node, year] = (total + amount, max(depth, hops))
    result_df = graphs.roll_up(
        make_df(spark, rows, "node int, year int, amount bigint"),
        make_df(spark, parents.items(), "node int, parent int"),
        "year",
        ["amount"],
    )
    assert values(result_df) == sort_rows(
        key + result for key, result in expected.items()
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "max_block", [1, 5, 1000], ids=["split to the end", "split some", "unsplit"]
)
def test_links_exactly_the_labels_within_max_edit_distance(spark, max_block):
    rng = random.Random(8)
    labels = set()
    for code in range(40):
        base = rng.choices("abñ😀 ", k=code // 2)
        for _ in range(12):
            letters = list(base)
            for _ in range(rng.randint(0, 4)):
                pos = rng.randint(0, len(letters))
                letters[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "abxy", k=rng.randint(0, 1)
                )
            labels.add((code, "".join(letters) or "a"))
    nodes = dict(enumerate(sorted(labels)))
    expected = [
        (a, b)
        for (a, (code, label)), (b, (other_code, other_label)) in combinations(
            nodes.items(), 2
        )
        if code == other_code and edit_distance(label, other_label) <= 2
    ]
    df = make_df(
        spark,
        [(node, *label) for node, label in nodes.items()],
        "node int, code int, label string",
    )
    edges = values(spelling.link_close_labels(df, "code", max_block).distinct())
    assert sorted(tuple(sorted(edge)) for edge in edges) == expected


def test_similar_pairs_includes_pairs_at_jaccard_threshold(spark):
    rng = random.Random(9)
    sets = {}
    for group in range(100):
        size = rng.choice([12, 30, 300])
        pool = rng.sample(range(10**9), 2 * size)
        for name, start in [("base", 0), ("half", size // 3), ("far", size - 2)]:
            sets[f"{group}-{name}"] = set(pool[start : start + size])
    sets |= {f"copy-{n}": sets["0-base"] for n in range(40)}
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    df = make_df(
        spark,
        [(name, sorted(items)) for name, items in sets.items()],
        "id string, items array<double>",
    )
    assert values(similarity.similar_pairs(df)) == sort_rows(expected)


def test_common_template_does_not_make_every_pair_a_candidate(spark):
    count, template = 1_500, list(range(12))
    sets = [
        (n, template + list(range(100 * n, 100 * n + 18))) for n in range(1, count + 1)
    ]
    sets.append((0, sets[0][1][:-1]))
    candidates = values(
        similarity.candidate_pairs(make_df(spark, sets, "member int, items array<int>"))
    )
    assert (0, 1) in candidates
    assert len(candidates) < 2 * count


def test_random_overlap_produces_few_candidate_pairs(spark):
    rng, count = random.Random(10), 1_000
    sets = [(n, sorted(rng.sample(range(30_000), 80))) for n in range(1, count + 1)]
    sets.append((0, sets[0][1][:40]))
    candidates = values(
        similarity.candidate_pairs(make_df(spark, sets, "member int, items array<int>"))
    )
    assert (0, 1) in candidates
    assert len(candidates) < count


def test_candidate_pairs_excludes_sets_of_very_different_sizes(spark):
    sets = [(n, list(range(20 * n, 20 * n + 20))) for n in range(100)] + [
        (100, list(range(2_000)))
    ]
    assert (
        values(
            similarity.candidate_pairs(
                make_df(spark, sets, "member int, items array<int>")
            )
        )
        == []
    )


def test_similar_pairs_is_exact_across_set_sizes_with_frequent_items(spark):
    rng, sets = random.Random(11), {"empty": set()}
    for size in [*range(1, 70), 96, 127, 128, 129, 192, 255, 256]:
        for kind, template in [("plain", []), ("templated", list(range(size // 2)))]:
            pool = template + rng.sample(range(100, 4_000), 2 * size - len(template))
            sets[f"{size}-{kind}-small"] = set(pool[:size])
            sets[f"{size}-{kind}-other half"] = set(pool[size:])
            sets[f"{size}-{kind}-shifted"] = set(pool[size // 3 :][:size])
            sets[f"{size}-{kind}-double"] = set(pool)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    df = make_df(
        spark,
        [(name, sorted(items)) for name, items in sets.items()],
        "id string, items array<double>",
    )
    assert values(similarity.similar_pairs(df)) == sort_rows(expected)
