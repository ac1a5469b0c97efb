"""Ways up a hierarchy and sums down it, against walking every way."""

import random
from decimal import Decimal

from wareflow.operators.hierarchy import chain_ends, circles, team_totals


def walk(above, node):
    """The nodes on the way up, and whether it ends."""
    way = [node]
    while above[way[-1]] in above:
        if above[way[-1]] in way:
            return way, False
        way.append(above[way[-1]])
    return way, True


def check(spark, above, own=None):
    own = own or {n: Decimal(n % 7) for n in above}
    nodes = spark.createDataFrame([(n, a, own[n], None) for n, a in above.items()], "id long, boss long, amount decimal(20,2), top string")
    ways = {n: walk(above, n) for n in above}
    got = {r["node"]: (r["top"], r["steps"]) for r in chain_ends(nodes, "id", "boss").collect()}
    assert got == {n: (way[-1], len(way) - 1) if ends else (None, None) for n, (way, ends) in ways.items()}
    round_ = {r["node"]: r["circle"] for r in circles(nodes, "id", "boss").collect()}
    assert round_ == {n: min(way) for n, (way, ends) in ways.items() if not ends and above[way[-1]] == n}
    teams = {n: [m for m, (way, _) in ways.items() if n in way] for n in above}
    got = {r["node"]: (r["members"], r["amount"]) for r in team_totals(nodes, "id", "boss", ["amount"]).collect()}
    assert got == {n: (len(team), sum(own[m] or 0 for m in team)) for n, team in teams.items()}


def test_long_chain_circle_and_chain_into_a_circle(spark):
    chain = {i: i + 1 for i in range(300)} | {300: None}
    circle = {400: 401, 401: 402, 402: 400} | {i: i - 1 for i in range(403, 440)} | {500: 500, 501: 500}
    check(spark, chain | circle | {600: 999})


def test_random_hierarchies(spark):
    rng = random.Random(8)
    for size in (1, 40, 150):
        above = {i: rng.choice([None, 1000, *range(size)]) for i in range(size)}
        check(spark, above, {i: rng.choice([None, Decimal("0.01"), Decimal(-3)]) for i in above})


def test_no_nodes(spark):
    nodes = spark.createDataFrame([], "id long, boss long, n long")
    assert chain_ends(nodes, "id", "boss").count() == circles(nodes, "id", "boss").count() == team_totals(nodes, "id", "boss", ["n"]).count() == 0
