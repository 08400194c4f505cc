"""Test text repair on synthetic non-ASCII names that are deliberately corrupted at random positions."""

import random
import re

from tablewarden.functions.encoding import REPLACEMENT_CHAR
from tablewarden.operators import text_repair
from tablewarden.operators.text_repair import repair_text
from tablewarden.workspace import materialize
from tests.comparing import sort_rows, collect_sorted


def test_repair_matches_brute_force_on_random_corruption(spark):
    rng = random.Random(2)
    intact = sorted(
        {
            "".join(rng.choices("жщ😀", k=rng.choice([2, 3, 4, 7, 12, 13, 40])))
            for _ in range(1500)
        }
    )
    corrupted = [
        "".join(rng.choice([char, char, REPLACEMENT_CHAR]) for char in name[:-1])
        + REPLACEMENT_CHAR
        for name in intact
    ]
    corrupted += [REPLACEMENT_CHAR + name[1:-1] + "ю" for name in intact[::10]]
    df = spark.createDataFrame(
        [(*entry, "X") for entry in enumerate(corrupted + intact * 2)],
        ["id", "name", "code"],
    )

    expected = []
    for row_id, name in enumerate(corrupted):
        matches = list(
            filter(re.compile(name.replace(REPLACEMENT_CHAR, ".")).fullmatch, intact)
        )
        expected.append(
            (
                row_id,
                "name",
                name,
                len(matches),
                matches[0] if len(matches) == 1 else None,
            )
        )
    assert collect_sorted(repair_text(df, "id", ["name"], ["code"])) == sort_rows(
        expected
    )


def test_repair_scales_near_linearly_for_long_names_with_common_prefix(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        text_repair,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )

    def count_intermediate_rows(n_names):
        rng = random.Random(3)
        intact = [
            "Краснооктябрьский " + "".join(rng.choices("абвгдежзиклмнопрстуфхцч", k=15))
            for _ in range(n_names)
        ]
        corrupted = [
            re.sub(
                r"\w",
                lambda match: REPLACEMENT_CHAR if rng.random() < 0.1 else match[0],
                name,
            )
            for name in intact
        ]
        names_df = spark.createDataFrame(
            list(enumerate(corrupted + intact)), ["id", "name"]
        ).coalesce(1)
        materialized_dfs.clear()
        assert all(
            row.repaired == intact[row.id]
            for row in repair_text(names_df, "id", ["name"], []).collect()
        )
        return sum(df.count() for df in materialized_dfs)

    assert count_intermediate_rows(3000) < 1.5 * 10 * count_intermediate_rows(300)
