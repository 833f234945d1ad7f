"""Small input tables that consist mostly of edge cases. All data, including the malformed lines, is synthetic.

The data covers one typical town and three villages that produce degenerate models: one with a single postcode, one
with two postcodes, and one where every sale has the same price.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmap.sources.dataset import SCHEMAS
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT
from tests.support import geometry, line, point, polygon, rectangle

BIG_ID = 1 << 60


def sale(
    identifier="{T}", price=100_000, day="2020-06-15", postcode="TW0 0AA", **overrides
) -> dict:
    defaults = dict.fromkeys(SALES_FORMAT.names, "") | {
        "property_type": "D",
        "new_build_flag": "N",
        "record_status": "A",
    }
    values = {
        "transaction_unique_identifier": identifier,
        "price": price,
        "postcode": postcode,
    }
    return (
        defaults | values | {"date_of_transfer": dt.date.fromisoformat(day)} | overrides
    )


def postcode(
    code: str, latitude: float | str, longitude: float | str, **overrides
) -> dict:
    defaults = dict.fromkeys(GAZETTEER_FORMAT.names, "") | {
        "status": "live",
        "usertype": "small",
        "country": "England",
    }
    position = {
        "lattitude": round(Decimal(str(latitude)), 8),
        "longitude": round(Decimal(str(longitude)), 8),
    }
    grid = {"easting": 1, "northing": None, "positional_quality_indicator": 1}
    return defaults | {"postcode": code} | grid | position | overrides


def make_sale_line(**raw_fields) -> str:
    """Build a quoted CSV line for a sale, inserting the given fields verbatim."""
    return ",".join(
        raw_fields.get(name, f'"{value}"')
        for name, value in sale(day="2022-03-04").items()
    )


def make_postcode_line(**raw_fields) -> str:
    defaults = postcode("TW0 0AA", 52.2, 0.1, northing=2)
    return ",".join(
        raw_fields.get(name, str(value)) for name, value in defaults.items()
    )


def write_tables(rows_by_table: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "postcode_data": _assign_edge_case_ids(_make_postcodes(rng), "db_id"),
        "pp_data": _assign_edge_case_ids(_build_sales(rng), "db_id"),
        "pp_lines": _assign_edge_case_ids(_build_sale_lines(), "line_id"),
        "postcode_lines": _assign_edge_case_ids(
            [{"line_text": text} for text in _build_postcode_lines()], "line_id"
        ),
        "pp_changes": _build_changes(),
        "pois": _assign_edge_case_ids(
            [
                {"tags": list(tags.items()), "geometry": shape}
                for tags, shape in _pois(rng)
            ],
            "poi_id",
        ),
        "tag_sets": [
            dict(zip(("tagset", "tag_key", "tag_value"), rule)) for rule in _TAG_RULES
        ],
        "street_edges": _assign_edge_case_ids(_build_street_edges(), "edge_id"),
        "boundaries": _assign_edge_case_ids(
            [
                {"place_name": name, "geometry": shape}
                for name, shape in _build_place_outlines()
            ],
            "place_id",
        ),
        "study_areas": _assign_edge_case_ids(_build_areas(), "area_id"),
        "valuation_requests": _assign_edge_case_ids(_build_requests(), "request_id"),
    }


_TAG_RULES = [
    ("amenity", "amenity", None),
    ("amenity", "amenity", "pub"),
    ("school", "amenity", "school"),
    ("food", "amenity", "pub"),
    ("food", "shop", None),
    ("park", "leisure", "park"),
    ("park", "leisure", "park"),
    ("station", "railway", "station"),
    ("water", "waterway", None),
    ("airfield", "aeroway", None),
]


def _assign_edge_case_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Assign non-contiguous IDs that range from negative values to integers a double cannot represent exactly."""
    return [
        row | {id_column: i * 3 - 4 + (BIG_ID if i > len(rows) // 2 else 0)}
        for i, row in enumerate(rows)
    ]


def _make_postcodes(rng: random.Random) -> list[dict]:
    town_postcodes = [
        postcode(f"TW{n} 0AA", rng.uniform(52.18, 52.22), rng.uniform(0.07, 0.13))
        for n in range(1, 40)
    ]
    return [
        *town_postcodes,
        postcode("TW0 0AA", 52.2, 0.1),
        postcode("TW0 0AA", 52.2, 0.1, status="terminated"),
        postcode("TW1 0AA", 52.21, 0.11),
        *[postcode(f"TW{n} 0AA", 52.205, 0.105) for n in range(2, 9)],
        postcode("ON1 0AA", 53.0, -1.0),
        postcode("TO1 0AA", 54.0, -2.0),
        postcode("TO2 0AA", 54.004, -2.005),
        postcode("SA1 0AA", 51.0, -3.0, country="Wales"),
        postcode("SA2 0AA", 51.001, -3.0, country="Wales"),
        postcode("FE1 0AA", 55.0, -2.0),
        postcode("ED1 0AA", 49.9591, -5.716667),
        postcode("ED2 0AA", "49.95909999", -5.0),
        postcode("EQ1 0AA", 0, -1.5),
        postcode("ZE1 0AA", 51.5, 0, easting=0),
        postcode("SC1 0AA", 56.0, -3.0, country="Scotland", outcode="  "),
    ]


def _build_sales(rng: random.Random) -> list[dict]:
    def generate_sales(
        count: int, postcodes: list[str], district: str, price: int | None = None
    ) -> list[dict]:
        return [
            sale(
                f"{{{district}{n}}}",
                price or round(rng.lognormvariate(12, 0.5) / 500) * 500,
                f"{rng.choice([2007, 2008, 2021, 2022])}-{rng.choice(['02', '03', '04', '10', '12'])}-28",
                rng.choice(postcodes),
                property_type=rng.choice(["D", "D", "S", "T", "F", "d", ""]),
                new_build_flag=rng.choice("YNNy"),
                district=district,
                county=district.title(),
            )
            for n in range(count)
        ]

    edge_case_postcodes = [
        "ED1 0AA",
        "ED2 0AA",
        "EQ1 0AA",
        "ZE1 0AA",
        "SC1 0AA",
        "",
        "tw2 0aa",
        "TW30AA",
        "XX9 9XX",
    ]
    return [
        *generate_sales(2400, ["TW0 0AA"], "BUSY"),
        *generate_sales(1500, [f"TW{n} 0AA" for n in range(36)], "TOWN"),
        *generate_sales(1050, ["ON1 0AA"], "ONE"),
        *generate_sales(1050, ["TO1 0AA", "TO2 0AA"], "TWO"),
        *generate_sales(1002, ["SA1 0AA", "SA2 0AA"], "SAME", price=123_456),
        *generate_sales(2, ["FE1 0AA"], "FEW"),
        *generate_sales(40, edge_case_postcodes, ""),
        sale("{FREE}", 0, "1995-01-01", property_type="O"),
        sale("{ONLY}", 77_000, "2022-12-31", property_type="O"),
        sale("{DEAR}", 4_294_967_295, "2008-02-29"),
        *[sale("", 1, "2007-12-01")] * 3,
        sale("", 2, "2007-11-30", street='THE "MEWS", TŶ MAWR'),
    ]


def _build_sale_lines() -> list[dict]:
    texts = [
        make_sale_line(),
        make_sale_line(),
        make_sale_line(street='"A ""B"", C  "', price="0000000000000000000000012"),
        make_sale_line(
            street='A""B\\',
            postcode='"TW1 0AA   "',
            date_of_transfer="2021-12-31 anything",
        ),
        make_sale_line(property_type='"é"', county="é" * 127 + "e"),
        make_sale_line(county="é" * 128, price="4294967296"),
        make_sale_line(locality='"\\N"'),
        make_sale_line(date_of_transfer="2021-02-29"),
        make_sale_line(street='"A" '),
        make_sale_line() + ",",
        make_sale_line()[:-1],
        "",
    ]
    file_names = [f"pp-{year}.csv" for year in (1995, 2009, 2021, 2022, 2023)] + [
        "pp-2021.csv.tmp",
        "PP-2000.csv",
        "",
    ]
    lines = [
        {"file_name": name, "line_text": text} for text in texts for name in file_names
    ]
    return [*lines, {"file_name": "pp-2010.csv", "line_text": ""}]


def _build_postcode_lines() -> list[str]:
    return [
        make_postcode_line(status="terminated"),
        make_postcode_line(),
        make_postcode_line(
            postcode="ON1 0AA  ",
            lattitude="53.000000005",
            longitude="-1.000000005",
            easting="\\N",
        ),
        make_postcode_line(
            postcode="TO1 0AA", lattitude="54", longitude="-2.000000004", northing=""
        ),
        make_postcode_line(
            postcode='"NEW"',
            country="Scotland",
            positional_quality_indicator="-2147483648",
        ),
        make_postcode_line(longitude="99.999999995", country="england"),
        make_postcode_line(
            easting="-1", lattitude=".5", positional_quality_indicator="2147483648"
        ),
        make_postcode_line(incode="\\N"),
        make_postcode_line(country='"Wales, North"'),
        "",
    ]


def _build_changes() -> list[dict]:
    def make_change(change_id: int, month: int, identifier: str, status: str) -> dict:
        metadata = {
            "change_id": change_id,
            "published_at": dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc),
        }
        return sale(identifier, change_id * 1000, record_status=status) | metadata

    return [
        make_change(1, 3, "{TOWN1}", "D"),
        make_change(2, 1, "{TOWN1}", "C"),
        *[make_change(3, 1, "", "A")] * 2,
        make_change(4, 2, "{NEW}", "D"),
        make_change(5, 2, "{NEW}", "C"),
        make_change(6, 1, "{UNKNOWN}", "D"),
        make_change(7, 9, "{TOWN2}", "c"),
        make_change(8, 9, "{NEW}", ""),
    ]


def _pois(rng: random.Random) -> list[tuple[dict, dict]]:
    def sample_town_point(stddev: float) -> dict:
        return point(rng.gauss(0.1, stddev), rng.gauss(52.2, stddev))

    school = {"amenity": "school"}
    park = {"leisure": "park"}
    return [
        *[
            ({"amenity": "pub", "shop": "wine"}, sample_town_point(0.002))
            for _ in range(70)
        ],
        *[
            ({"amenity": value}, sample_town_point(0.02))
            for value in ["school"] * 6 + ["School", "pub ", "café", ""]
        ],
        *[({"railway": "station"}, sample_town_point(0.03)) for _ in range(3)],
        *[(park, point(0.15, 52.25))] * 5,
        (school, point(0.151, 52.25)),
        (
            park,
            polygon(
                rectangle(0.08, 52.19, 0.12, 52.21),
                rectangle(0.09, 52.195, 0.11, 52.205),
            ),
        ),
        (
            park,
            geometry(
                "polygon",
                [rectangle(0.0, 52.0, 0.01, 52.01)[::-1]],
                [rectangle(0.2, 52.3, 0.23, 52.31)],
            ),
        ),
        (school, polygon(rectangle(0.099, 52.199, 0.1, 52.2))),
        (school, polygon(rectangle(0.19, 52.29, 0.25, 52.32))),
        (school, point(0.085, 52.2)),
        (
            school | park,
            polygon([(-2.01, 54.0), (-2.0, 54.01), (-2.0, 54.01), (-2.01, 54.0)]),
        ),
        (school, line((-1.0, 53.01), (-1.0, 53.01))),
        (school, line((-3.01, 51.0), (-2.99, 51.004))),
        ({"railway": "station"}, point(-2.02, 54.0)),
        ({"shop": "farm"}, point(-1.02, 53.0)),
        ({"waterway": "river"}, line((-0.5, 51.9), (0.7, 52.5), (0.9, 53.0))),
        ({"waterway": "canal"}, line((-3.0, 40.0), (-3.0, 58.0))),
        ({}, point(0.1, 52.2)),
    ]


def _build_street_edges() -> list[dict]:
    node_coords = {
        BIG_ID + n: (52.18 + n * 0.0004, 0.1 + 0.002 * (n % 3)) for n in range(100)
    }
    node_coords |= {
        -1: (53.0, -1.001),
        -2: (53.001, -1.001),
        5: (53.002, -1.0),
        6: (53.003, -1.0),
        7: (54.0, -2.0001),
    }
    path_edges = [
        (BIG_ID + n, BIG_ID + n + 1)[:: 1 if n % 2 else -1] for n in range(99)
    ]
    return [
        {
            "from_node": src,
            "to_node": dst,
            "length_m": 40.0 + i * 7 % 190,
            "oneway": True,
            "highway": "residential",
        }
        | dict(
            zip(
                ("from_lat", "from_lon", "to_lat", "to_lon"),
                node_coords[src] + node_coords[dst],
            )
        )
        for i, (src, dst) in enumerate(
            [*path_edges, path_edges[0], (-1, -2), (5, 6), (6, 5), (7, 7)]
        )
    ]


def _build_place_outlines() -> list[tuple[str, dict]]:
    return [
        (
            "Tŷ Mawr",
            polygon(
                rectangle(0.05, 52.15, 0.15, 52.25), rectangle(0.1, 52.19, 0.12, 52.215)
            ),
        ),
        ("TŶ MAWR ", polygon([(-1.0, 53.0), (-0.9, 53.1), (-1.1, 53.1), (-1.0, 53.0)])),
        (
            "Twin Isles",
            geometry(
                "polygon",
                [rectangle(-2.1, 53.9, -2.0, 54.1)],
                [rectangle(-2.0, 53.9, -1.9, 54.1)],
            ),
        ),
        ("Flatland", polygon([(-3.1, 51.0), (-2.9, 51.0), (-2.9, 51.0), (-3.1, 51.0)])),
        ("Nowhere", polygon(rectangle(3.0, 50.0, 3.1, 50.1))),
        ("Dot", point(0.1, 52.2)),
    ]


def _build_areas() -> list[dict]:
    def make_area(*bounds: float, **extra_fields) -> dict:
        return (
            dict(zip(("min_lat", "max_lat", "min_lon", "max_lon"), bounds))
            | extra_fields
        )

    return [
        make_area(52.18, 52.22, 0.07, 0.13, place_name="  tŷ mawr "),
        make_area(
            52.18,
            52.22,
            0.07,
            0.13,
            place_name="Ty Mawr, Wales",
            property_type="d",
            date_to=dt.date(2008, 2, 28),
        ),
        make_area(
            52.2, 52.2, 0.1, 0.1, place_name="dot", date_from=dt.date(2022, 12, 28)
        ),
        make_area(52.197, 52.198, 0.095, 0.096, place_name=""),
        make_area(52.191, 52.192, 0.081, 0.082),
        make_area(52.22, 52.18, 0.07, 0.13, place_name="Twin Isls"),
        make_area(
            52.9,
            53.1,
            -1.1,
            -0.9,
            date_from=dt.date(2022, 1, 1),
            date_to=dt.date(2007, 1, 1),
        ),
        make_area(53.9, 54.1, -2.1, -1.9),
        make_area(50.9, 51.1, -3.1, -2.9),
        make_area(49.9591, 55.8111, -5.716667, 1.766667),
        make_area(-90, 90, -180, 180),
    ]


def _build_requests() -> list[dict]:
    def make_request(latitude, longitude, day="2022-03-01", property_type="D") -> dict:
        return {
            "latitude": latitude,
            "longitude": longitude,
            "valuation_date": day and dt.date.fromisoformat(day),
            "property_type": property_type,
            "submitted_at": dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
        }

    covered_coords = [
        (52.2, 0.1),
        (52.2, 0.1),
        (52.215, 0.125),
        (53.001, -1.0),
        (54.0, -2.001),
        (51.0, -3.0),
        (55.0, -2.0),
    ]
    uncovered_coords = [
        (50.5, -4.5),
        (49.9591, 1.766667),
        (0.1, 52.2),
        (None, 0.1),
        (90.0, 0.0),
    ]
    return [
        *[make_request(*coords) for coords in covered_coords + uncovered_coords],
        make_request(52.2, 0.1, "2030-01-01"),
        make_request(52.2, 0.1, "1995-01-20", "O"),
        make_request(52.2, 0.1, None),
        make_request(52.2, 0.1, None, None),
        make_request(52.2, 0.1, property_type="d"),
    ]
