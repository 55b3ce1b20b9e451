"""Chains of accidents against all pairs, on made-up accidents."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from roadstar.operators.chains import accident_chains

SCHEMA = "id long, source_file string, source_row long, uf string, br string, km decimal(10,3), data_inversa date, horario string"


def brute_force(rows):
    moment = {r[0]: datetime.combine(r[6], datetime.min.time()) + timedelta(hours=int(r[7][:2]), minutes=int(r[7][3:5]), seconds=int(r[7][6:]))
              for r in rows if None not in r}
    sound = [r for r in rows if None not in r]
    chain = {r[0]: {r[0]} for r in sound}
    for a in sound:
        for b in sound:
            if a[3:5] == b[3:5] and abs(a[5] - b[5]) <= 2 and abs(moment[a[0]] - moment[b[0]]) <= timedelta(hours=2) and chain[a[0]] is not chain[b[0]]:
                both = chain[a[0]] | chain[b[0]]
                for i in both:
                    chain[i] = both
    place = {r[0]: r[1:3] for r in sound}
    found = set()
    for i, both in chain.items():
        if len(both) > 1:
            first = min(both, key=lambda k: (moment[k], place[k]))
            found.add((*place[i], *place[first], len(both)))
    return found


def test_chains_match_all_pairs(spark):
    draw = random.Random(11)
    rows = []
    for i in range(700):
        km = Decimal(draw.choice([draw.randrange(-4000, 60_000), 2000 * draw.randrange(20)])) / 1000
        day, hour = date(2021, 12, 31) + timedelta(days=draw.randrange(4)), draw.randrange(24)
        time = f"{hour:02}:{draw.choice([0, 0, 59, 30]):02}:{draw.choice([0, 0, 59]):02}"
        rows.append((i + 1, f"f{i % 3}", i, draw.choice(["PR", "SC"]), draw.choice(["277", "0277"]), km, day, time))
    rows += [(900, "f9", 1, "PR", "277", None, date(2022, 1, 1), "00:00:00"), (901, "f9", 2, "PR", "277", Decimal(1), date(2022, 1, 1), None)]
    rows += [(910 + i, "f8", i, "SP", "1", Decimal(5), date(2022, 1, 1), "10:00:00") for i in range(3)]  # equal accidents
    rows += [(920, "f7", 1, "RJ", "1", Decimal(5), date(2022, 1, 1), "10:00:00"), (921, "f7", 2, "RJ", "1", Decimal("7.001"), date(2022, 1, 1), "10:00:00")]
    expected = brute_force(rows)
    found = [tuple(r) for r in accident_chains(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {e[4] for e in expected} > {2, 3}


def test_no_accidents_no_chains(spark):
    assert accident_chains(spark.createDataFrame([], SCHEMA)).count() == 0
