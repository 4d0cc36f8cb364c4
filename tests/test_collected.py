"""Tests for processing collected listings. All records, including their errors, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.support import assert_same_rows, fetch_sql_rows, write_source
from tripmart.collected import handover, resolution, screening
from tripmart.sources import Warehouse
from tripmart.statements import load_statement

HEADER = "name,latitude,longitude,entry_price,province,facilities"


def write_collected_source(folder, *files: list[str], **tables) -> str:
    file_rows = [
        {
            "file_name": f"{index}.csv",
            "modified_at": datetime(2025, 1, 1 + index),
            "csv_bytes": "\n".join(lines).encode("latin-1"),
        }
        for index, lines in enumerate(files)
    ]
    return write_source(folder / "source", collected_files=file_rows, **tables)


def test_quarantined_records_preserve_raw_fields(spark, tmp_path):
    lines = [
        "name,category,latitude,longitude,postal_code,wifi",
        "A,coast,1,2,007",
        "N/A,coast,1,x,,yes",
    ]
    source = write_collected_source(
        tmp_path, lines, categories=[{"id": 3, "name": "Coast"}]
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    screening.validate_collected_listings(spark, source, warehouse)
    (accepted,) = warehouse[screening.ACCEPTED_TABLE].collect()
    (rejected,) = warehouse[screening.QUARANTINED_TABLE].collect()
    assert (accepted.category_id, accepted.latitude, accepted.postal_code) == (
        3,
        1.0,
        "007",
    )
    assert (rejected.file_name, rejected.reason) == ("0.csv", "no_name")
    assert rejected.original_fields == dict(
        zip(lines[0].split(","), lines[2].split(","))
    )


def test_only_unmatched_listings_are_published_as_new(spark, tmp_path):
    existing = [{"id": 7, "name": "Blue Cove", "latitude": -6.0, "longitude": 106.0}]
    source = write_collected_source(
        tmp_path,
        [HEADER, "BLUE COVE,-6.001,106", "Blue Cove,-7,106"],
        destinations=existing,
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    screening.match_collected_listings(spark, source, warehouse)
    assert_same_rows(
        warehouse[screening.NEW_LISTINGS_TABLE], [("blue cove", -7.0, 106.0, 1)]
    )


def test_new_destinations_are_deduplicated_and_exported_with_merged_fields(
    spark, tmp_path
):
    header = (
        "name,category,latitude,longitude,entry_price,description,province,facilities"
    )
    first_file = [
        header,
        "Blue Cove,coast,-6,106",
        'Café Rock ,Coast,-7,106,,,Atlantis,"toilet, Spa"',
        "-,coast,-8,106",
        "Blue Cave,coast,-6.001,106",
        "Dear Place,coast,-9,106,free",
    ]
    transitive_matches_file = [
        header,
        "CAFÉ ROCK,coast,-7.004,106,5,Steep,bali,Guide",
        "café rock,coast,-7.008,106,9",
    ]
    lookups = [
        (4, "province", "Bali"),
        (2, "facility", "Toilet"),
        (1, "facility", "Guide"),
    ]
    source = write_collected_source(
        tmp_path,
        first_file,
        transitive_matches_file,
        first_file,
        categories=[{"id": 3, "name": "Coast"}],
        lookups=[dict(zip(("id", "kind", "name"), row)) for row in lookups],
        destinations=[
            {"id": 7, "name": "Blue Cove", "latitude": -6.0, "longitude": 106.0}
        ],
    )
    expected = [
        (
            "0.csv",
            2,
            "Café Rock",
            3,
            "Steep",
            5.0,
            -7.0,
            106.0,
            4,
            None,
            [1, 2],
            None,
            4,
            False,
        ),
        (
            "0.csv",
            4,
            "Blue Cave",
            3,
            None,
            None,
            -6.001,
            106.0,
            None,
            None,
            [],
            None,
            2,
            True,
        ),
    ]
    output_path = str(tmp_path / "new")
    assert_same_rows(
        handover.hand_over_new_destinations(spark, source, output_path), expected
    )
    csv_df = spark.read.csv(output_path, header=True).select(
        "name", "description", "facility_ids"
    )
    assert_same_rows(csv_df, [("Café Rock", "Steep", "1,2"), ("Blue Cave", None, None)])


def test_place_records_are_merged_by_majority_vote(spark, tmp_path):
    dup_file = [HEADER, "Blue Lagon,-6.001,106.0,9000,Bali"]
    other_file = [
        HEADER,
        'BLUE LAGOON,"-6,002",106.0,5000,bali,"Toilet, Parking"',
        " Blue  Lagoon,106.0,-6.003,5000,Bali,Toilet",
        'Blue Lagoom,-,,"about 9,000",Bali,Guide',
        "Blue Lagoon,-8,115,free,Lombok",
        "Blue Lagoon,,,,",
        "Pier Number 1,-5,105",
        "Pier Number 2,-5,105",
        ",-5,105",
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    places_df = resolution.resolve_collected_places(
        spark,
        write_collected_source(tmp_path, dup_file, dup_file, dup_file, other_file),
        warehouse,
    )
    expected = [
        ("Blue Lagoon", 5000.0, -6.002, "Bali", 3, 6, 3),
        ("Blue Lagoon", 0.0, -8.0, "Lombok", 0, 1, 1),
        # This record could match either Blue Lagoon, so it is left unmerged.
        ("Blue Lagoon", None, None, None, 0, 1, 1),
        ("Pier Number 1", None, -5.0, None, 0, 1, 1),
        ("Pier Number 2", None, -5.0, None, 0, 1, 1),
        (None, None, -5.0, None, 0, 1, 0),
    ]
    columns = [
        "name",
        "entry_price",
        "latitude",
        "province",
        "facilities",
        "records",
        "name_variants",
    ]
    assert_same_rows(places_df.select(columns), expected)
    facilities_df = warehouse[resolution.PLACE_FACILITIES_TABLE].join(
        places_df, "place_id"
    )
    assert_same_rows(
        facilities_df.select("province", "facility", "votes"),
        [("Bali", "Guide", 1.0), ("Bali", "Parking", 1.0), ("Bali", "Toilet", 2.0)],
    )


def test_known_places_are_recovered_from_noisy_records(spark, tmp_path):
    rng = random.Random(9)
    ground_truth = set()
    lines = [HEADER]
    for _ in range(150):
        name = "".join(rng.choices("abdegiklmnoprstu", k=9)).title() + " Beach"
        lat = rng.uniform(-6.05, -6)
        lon = rng.uniform(106, 106.05)
        price = rng.randrange(9) * 500
        ground_truth.add((name, float(price)))
        typo_pos = rng.randrange(len(name))
        for raw_name, raw_price in [
            (name, price),
            (name.upper(), price),
            (name[:typo_pos] + name[typo_pos + 1 :], 7),
        ]:
            lines.append(
                f"{raw_name},{lat + rng.gauss(0, 5e-4):.5f},{lon:.5f},{raw_price},Banten"
            )
        lines.append(f"{name},,,,Banten")
    places_df = resolution.resolve_collected_places(
        spark, write_collected_source(tmp_path, lines)
    )
    assert_same_rows(
        places_df.select("name", "entry_price", "records"),
        [(*place, 4) for place in ground_truth],
    )


@pytest.mark.parametrize("rows", ["sample", "odd_source", "empty_source"])
def test_every_record_resolves_to_exactly_one_place(spark, request, tmp_path, rows):
    source = request.getfixturevalue(rows)
    warehouse = Warehouse(spark, str(tmp_path))
    places_df = resolution.resolve_collected_places(spark, source, warehouse)
    places_df = places_df.select("place_id", "records")
    assert sum(row.records for row in places_df.collect()) == len(
        fetch_sql_rows(source, load_statement("collected_records"))
    )
    assert_same_rows(
        places_df,
        warehouse[resolution.PLACE_RECORDS_TABLE].groupBy("place_id").sum("records"),
    )
