"""Hand-built rows for NULLs, ties and boundaries that the shared tables may lack.

Every listing, seller, counter and order line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from carlead.functions import dates, text
from carlead.operators import listings as L
from carlead.operators import quality as Q
from carlead.operators import sellers as S
from carlead.operators import statistics as ST
from carlead.operators.analytics import segment_split
from carlead.operators.temporal import horizon_join, latest_day_totals
from carlead.schemas import COUNTER_FIELDS, SNAPSHOT_FIELDS, ddl

D = dt.date


def _snapshot(spark, rows):
    """Snapshot rows from (reference, day, first_online, online, year, month, day, owner)."""
    full = []
    names = [n for n, _ in SNAPSHOT_FIELDS]
    for ref, snap, first, online, y, m, d, owner in rows:
        values = dict.fromkeys(names)
        values.update(
            reference=ref, vehicle_id="v" + ref, owner_correlation_id=owner, date_snapshot=snap,
            first_online_date=first, f_status_online=online, year=y, month=m, day=d,
        )
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, ddl(SNAPSHOT_FIELDS))


def _counters(spark, rows):
    """Counter rows from (ref, day, total, type, page, quality, source)."""
    full = [(r, d, t, ty, p, q, s, str(d.year), f"{d.month:02d}", f"{d.day:02d}") for r, d, t, ty, p, q, s in rows]
    return spark.createDataFrame(full, ddl(COUNTER_FIELDS))


def test_cohort_keeps_only_the_day_after_going_online(spark):
    snaps = _snapshot(spark, [
        ("A", D(2024, 1, 1), D(2024, 1, 1), True, "2024", "01", "01", "c1"),
        ("A", D(2024, 1, 2), D(2024, 1, 1), True, "2024", "1", "2", "c1"),
        ("A", D(2024, 1, 3), D(2024, 1, 1), True, "2024", "01", "03", "c1"),
        ("B", D(2024, 1, 2), D(2024, 1, 1), False, "2024", "01", "02", "c1"),
    ])
    kept = L.listing_cohort(snaps).select("reference", "date_snapshot").collect()
    assert [(r.reference, r.date_snapshot) for r in kept] == [("A", D(2024, 1, 2))]


def test_clean_counters_quality_and_source(spark):
    rows = _counters(spark, [
        ("A", D(2024, 1, 5), 1, "PHONE_CLICKED", "DETAIL", None, "classified:web:desktop"),
        ("A", D(2024, 1, 5), 2, "PHONE_CLICKED", "DETAIL", "1", "classified:web:desktop"),
        ("A", D(2024, 1, 5), 3, "PHONE_CLICKED", "DETAIL", "0", None),
        ("A", D(2024, 1, 5), 4, "PHONE_CLICKED", "DETAIL", "-1", "classified:newcar:web"),
    ])
    assert [r.nb_occurence_total for r in L.clean_counters(rows).collect()] == [1]


def test_latest_day_total_example(spark):
    cohort = spark.createDataFrame([("A", D(2024, 1, 2)), ("Z", D(2024, 1, 2))], "reference string, date_snapshot date")
    source = "classified:web:desktop"
    events = L.contact_events(_counters(spark, [
        ("A", D(2024, 1, 10), 3, "PHONE_CLICKED", None, "0", source),
        ("A", D(2024, 2, 16), 5, "PHONE_CLICKED", "DETAIL", "0", source),
        ("A", D(2024, 2, 16), 2, "EDIT_MAIL_CLICKED", "LISTING", "0", source),
        ("A", D(2024, 2, 17), 9, "PHONE_CLICKED", "DETAIL", "0", source),
    ]))
    totals = latest_day_totals(horizon_join(cohort, events), output="total_ic").collect()
    assert [(r.reference, r.total_ic) for r in totals] == [("A", 7)]


def _lines(spark, rows):
    schema = (
        "ccl_numero string, ccl_type_de_bien string, pk_produit_id bigint, commande_date_de_debut date, "
        "commande_date_de_fin date, commande_site_label string, commande_motif_de_fermeture string, "
        "commande_volume_forfait int, commande_quantity int, commande_prix_total decimal(18,2), "
        "produit_nom string, produit_type_vitrine string, product_famille_de_produit string"
    )
    return spark.createDataFrame(rows, schema)


def test_interval_join_bounds_and_null_end(spark):
    calendar = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 5),)], "date_snapshot date")
    lines = _lines(spark, [
        ("C1", "VO", 1, D(2023, 12, 1), D(2024, 1, 5), "Site Auto", None, 0, 1, decimal.Decimal("1.00"), "P", None, "PAI"),
        ("C2", "VO", 1, D(2023, 12, 1), None, "Site Auto", None, 0, 1, decimal.Decimal("1.00"), "P", None, "PAI"),
        ("C3", "VO", 1, D(2024, 1, 6), D(2024, 1, 2), "Site Auto", None, 0, 1, decimal.Decimal("1.00"), "P", None, "PAI"),
    ])
    days = S.subscription_active_days(lines, calendar).select("ccl_numero", "date_snapshot").collect()
    assert sorted((r.ccl_numero, r.date_snapshot) for r in days) == [("C1", D(2024, 1, 1)), ("C1", D(2024, 1, 5))]


def test_first_day_tiers_keep_ties(spark):
    tiers = spark.createDataFrame(
        [("C1", D(2024, 1, 1), "VO", "FA"), ("C1", D(2024, 1, 1), "VO", "FAI"), ("C1", D(2024, 1, 2), "VO", "MOTO")],
        "ccl_numero string, date_snapshot date, ccl_type_de_bien string, niveau_pack string",
    )
    assert sorted(r.niveau_pack for r in S.seller_package(tiers).collect()) == ["FA", "FAI"]


def test_spend_of_a_single_option_line(spark):
    days = _lines(spark, [
        ("C1", "VO", 1, D(2024, 1, 1), D(2024, 1, 1), "Site Auto", None, 0, None, decimal.Decimal("10.00"), "L", None, "Livraison"),
    ]).withColumnRenamed("commande_date_de_debut", "date_snapshot")
    row = S.daily_spend(days).first()
    assert (row.nb_place_parking, row.selection_pack, row.total_price, row.total_price_hors_option) == (
        0, 0, decimal.Decimal("10.00"), None)


def test_seller_match_upper_cases_only_the_owner(spark):
    cohort = spark.createDataFrame([("A", D(2024, 1, 2), "c1"), ("B", D(2024, 1, 2), "c2 ")],
                                   "reference string, date_snapshot date, owner_correlation_id string")
    packages = spark.createDataFrame([("C1", "VO", "FA"), ("c1", "VO", "FAI"), ("C2", "VO", "FA")],
                                     "ccl_numero string, ccl_type_de_bien string, niveau_pack string")
    got = sorted((r.reference, r.niveau_pack) for r in S.seller_join(cohort, packages).collect())
    assert got == [("A", "FA"), ("B", None)]


@pytest.mark.parametrize("zip_code,prefix", [("01000", "01"), ("2A004", "2A"), ("1000", "10"), ("7", "7"), (None, None)])
def test_postal_prefix(spark, zip_code, prefix):
    df = spark.createDataFrame([(zip_code,)], "z string")
    assert df.select(text.postal_prefix(F.col("z"))).first()[0] == prefix


@pytest.mark.parametrize("motor,expected", [("1.5 dci 90", "dci"), ("1.5  dci 90", "dci"), (" 1.5 dci 90 ", "dci"),
                                            ("1.5 dci", None), ("e-motion", None), (None, None)])
def test_motor_type(spark, motor, expected):
    df = spark.createDataFrame([(motor,)], "m string")
    assert df.select(text.motor_type(F.col("m"))).first()[0] == expected


@pytest.mark.parametrize("options,norm,flag", [("['gps']", "['gps']", 1), ("[]", "[]", 0), ("[ ]", "[ ]", 0),
                                               ("gps", "[]", 0), (None, "[]", 0), ("['a', None]", "['a', None]", 1),
                                               (" ['gps']", "[]", 0)])
def test_option_lists(spark, options, norm, flag):
    df = spark.createDataFrame([(options,)], "options string")
    row = df.select(text.normalize_options(F.col("options")), text.has_options(F.col("options"))).first()
    assert (row[0], row[1]) == (norm, flag)


def test_day_differences(spark):
    df = spark.createDataFrame(
        [(D(2024, 3, 1), D(2023, 3, 1), 2019, D(2024, 2, 1)), (D(2024, 3, 1), None, 2020, None)],
        "date_snapshot date, vehicle_first_circulation_date date, vehicle_year int, constructor_warranty_end_date date",
    )
    rows = df.select(dates.vehicle_age_days(), dates.warranty_days()).collect()
    assert [tuple(r) for r in rows] == [(366, -29), (1460, None)]


def test_trim_index_example(spark):
    rows = spark.createDataFrame(
        [("m", "x", "c", "A", 10.0), ("m", "x", "c", "A", 20.0), ("m", "x", "c", "B", 60.0), (None, "x", "c", "A", 5.0),
         ("m", "x", "c", None, None)],
        "vehicle_make string, vehicle_model string, vehicle_commercial_name string, vehicle_trim_level string, v_specs_price double",
    )
    indexed = ST.apply_trim_index(rows, ST.trim_median_price(rows), ST.model_mean_price(rows)).collect()
    got = sorted((r.vehicle_make or "", r.vehicle_trim_level or "", round(r.trim_level_normalized, 4)) for r in indexed)
    assert got == [("", "A", 1.0), ("m", "", 1.0), ("m", "A", 0.5), ("m", "A", 0.5), ("m", "B", 2.0)]


def test_target_encoding_example(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", None), (None, 5)], "vehicle_make string, nb_ic bigint")
    encodings = {"vehicle_make": "vehicle_make_encoded"}
    stats = ST.fit_target_encoding(rows, columns=list(encodings))
    got = sorted(
        (r.vehicle_make or "", r.vehicle_make_encoded) for r in ST.apply_target_encoding(rows, stats, encodings).collect()
    )
    assert got == [("", None), ("a", 2.0), ("a", 2.0), ("a", 2.0)]


def test_segments(spark):
    rows = spark.createDataFrame([(0,), (4,), (None,)], "nb_ic bigint")
    assert [r.segment for r in segment_split(rows).collect()] == [0, 1, 0]


def test_repeated_copies_are_spread_in_chunks(spark):
    counted = spark.createDataFrame([("x", 5), ("y", 1), ("z", 3)], "v string, _copies long")
    repeated = Q.repeat_rows(counted, F.col("_copies") - 1, chunk=2)
    assert sorted(r.v for r in repeated.collect()) == ["x", "x", "x", "x", "z", "z"]


def test_quarantine_reasons(spark):
    source = "classified:web:desktop"
    rows = _counters(spark, [
        ("A", D(2024, 1, 5), 1, "PHONE_CLICKED", "DETAIL", "0", source),
        ("A", D(2024, 1, 5), 1, "PHONE_CLICKED", "DETAIL", "0", source),
        ("A", D(2024, 1, 5), 1, "PHONE_CLICKED", "DETAIL", "0", source),
        ("Q", D(2024, 1, 5), 1, "PHONE_CLICKED", "DETAIL", "0", source),
        ("A", D(2024, 1, 6), 1, "PHONE_CLICKED", None, "0", source),
    ]).unionByName(
        spark.createDataFrame([("A", D(2024, 1, 4), 2, "PHONE_CLICKED", "DETAIL", "0", source, "2024", "01", "05")],
                              ddl(COUNTER_FIELDS))
    )
    refs = spark.createDataFrame([("A",)], "reference string")
    valid, quarantined = Q.counter_quarantine(rows, refs)
    assert sorted(r.reason for r in quarantined.collect()) == ["duplicate", "duplicate", "incomplete", "late", "orphan"]
    assert valid.count() == 1


def test_first_active_day_keeps_the_lines_of_each_first_day(spark):
    from carlead.operators.temporal import active_interval_join, first_active_day

    # The calendar has a gap from the 4th to the 8th.
    calendar = spark.createDataFrame([(D(2024, 1, d),) for d in (2, 3, 9, 10)], "date_snapshot date")
    spans = {
        "before the calendar": (D(2023, 5, 1), D(2024, 1, 2)), "from a day": (D(2024, 1, 3), D(2024, 1, 30)),
        "in the gap": (D(2024, 1, 4), D(2024, 1, 8)), "over the gap": (D(2024, 1, 5), D(2024, 1, 9)),
        "after": (D(2024, 1, 11), D(2024, 2, 1)), "reversed": (D(2024, 1, 10), D(2024, 1, 2)),
        "no start": (None, D(2024, 1, 9)), "no end": (D(2024, 1, 2), None),
    }
    lines = spark.createDataFrame(
        [(name, *span) for name, span in spans.items()],
        "line string, commande_date_de_debut date, commande_date_de_fin date",
    )
    every_day = active_interval_join(lines, calendar).groupBy("line").agg(F.min("date_snapshot").alias("day"))
    found = {r.line: r.date_snapshot for r in first_active_day(lines, calendar).collect()}
    assert found == {r.line: r.day for r in every_day.collect()}
    assert found == {"before the calendar": D(2024, 1, 2), "from a day": D(2024, 1, 3), "over the gap": D(2024, 1, 9)}
    assert first_active_day(lines, calendar.where("false")).count() == 0


def test_tiers_of_days_equal_label_then_tiers(spark, sf001):
    from carlead.config import ALL_FAMILIES, PACK_FAMILIES
    from carlead.jobs.sellers import _active_days

    days = _active_days(spark, sf001, ALL_FAMILIES)
    two_steps = S.package_tiers(S.package_label(days, PACK_FAMILIES))
    one_step = S.tiers_of_days(days, PACK_FAMILIES)
    assert two_steps.exceptAll(one_step).count() == 0 and one_step.exceptAll(two_steps).count() == 0


def test_scale_settings_follow_input_size():
    from carlead.session import scale_settings

    small = scale_settings(10 * 2**20, 8)
    large = scale_settings(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert large["spark.sql.shuffle.partitions"] == str(4 * 8000)
    assert scale_settings(2 * 2**40, 8000)["spark.sql.shuffle.partitions"] == str(16000)


def test_only_snapshots_with_repeated_keys_are_compared_as_whole_rows(spark):
    from carlead.operators.quality import dedup_snapshots, repeated_keys

    day = dt.date(2024, 1, 2)
    rows = [(f"R{i}", day, i) for i in range(20)] + [("R3", day, 3), ("R3", day, 3), ("R4", day, 99), ("R5", day, None), ("R5", day, None)]
    table = spark.createDataFrame(rows, "reference string, date_snapshot date, price int")
    repeated = repeated_keys(table)
    assert repeated.count() == 3
    rates = dedup_snapshots(table.withColumn("rate", F.col("price") * F.lit(-0.0)), repeated).select(F.col("rate").cast("string"))
    assert {row.rate for row in rates.collect()} == {"0.0", None}
    found = [tuple(row) for row in dedup_snapshots(table, repeated).collect()]
    assert sorted(found, key=repr) == sorted(set(rows), key=repr)
