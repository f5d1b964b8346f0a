"""Helpers for building small input tables. All names, codes and values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilth.domain import CONSERVATION, CONVENTIONAL, CROPS, MULCH_TILL, NO_TILL, REDUCED
from tilth.sources import schemas
from tilth.sources.schemas import Table

TILLAGE_HEADER = "Huc8,Huc8 Name,Crop,Tillage Method,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {
    "huc8": "07080205",
    "huc8_name": "Alder",
    "crop": "Corn",
    "winter_cover": "Cover Crop",
    "tillage_method": NO_TILL,
    "year": 2015,
    "area_acres": 100.0,
    "lod_map_acres": "1.00M",
    "pct_of_row_crop_acres": "1%",
    "source_file": "a.csv",
    "exported_at": datetime(2020, 1, 1),
    "record_id": 1,
    "practice_name": "Cover Crop",
    "huc12_code": "070802050101",
    "applied_year": 2015,
    "applied_amount_total": 10.0,
    "recorded_at": datetime(2016, 1, 1),
    "modified_at": datetime(2020, 10, 1),
}


def build_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's schema, using defaults for omitted columns."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist([{**_DEFAULT_VALUES, **row} for row in rows], schema)


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the input table's schema, using defaults for omitted columns."""
    return spark.createDataFrame(build_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for table in schemas.INPUT_TABLES:
        if table.name in tables:
            pq.write_table(
                build_arrow_table(table, tables[table.name]),
                data_dir / f"{table.name}.parquet",
            )
    return str(data_dir)


def append_parquet_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet part file to the table's directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    """Write text files, preserving their line endings."""
    for name, text in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


# Each value pool is a pair of (typical values, deliberately corrupted values).
_CODES = (
    ["07080205", "07080206", "07100004", "10230003"],
    [
        None,
        "7080205",
        "7080205.0",
        "7.080205E6",
        "07080205 ",
        "07080205\n",
        "",
        "NA",
        "٠٧٠٨٠٢٠٥",
    ],
)
_NAMES = (
    ["Alder", "Birch"],
    [None, "alder", "Aldér", 'Ash, "Upper"\nFork', "back\\slash"],
)
_CROPS = (CROPS, [None, "corn", " Corn", "NA", "", "\uffee", "😀"])
_COVERS = (
    ["Cover Crop", "No Cover Crop"],
    [
        None,
        "cover crop",
        "Cover  Crop",
        "Cover\xa0Crop",
        "No Cover",
        "É a.`b`",
        "é a.`b`",
        " ",
    ],
)
_TILLAGES = (
    [CONVENTIONAL, REDUCED, MULCH_TILL, NO_TILL],
    [
        None,
        CONSERVATION,
        "Unclassified",
        "No Till (>50 % Residue)",
        NO_TILL.lower(),
        "Cover Crop",
    ],
)
_YEARS = ([2005, 2006, 2008, *range(2011, 2019)], [None, 17, 2004, 2019, -1])
_AREAS = ([16.25, 100.0, 250.5, 1024.0, 3333.0], [None, 0.0, -99.0, 65536.0])
_MILLIONS = (
    ["0.5M", "0.50M"],
    [None, "n/a", "0.00M", "850K", "1,240K", "-1M", "2e0M", "*"],
)
_PERCENTS = (
    ["0.25%", "2.5%", "12%"],
    [None, "n/a", "<0.125%", "-3%", "150%", "15-30%", ".5%"],
)
_PRACTICES = (
    ["Cover Crop", "Cover Crop - Winter Hardy", "Terrace"],
    [
        None,
        "cover crop",
        "",
        " NA\t",
        'Pipe, 8" \\',
        "two\r\nlines\n",
        "#1",
        "lone\rreturn",
    ],
)
# This timestamp falls in the North American DST gap, so it does not exist in those time zones.
_FIRST_TIME = datetime(2019, 3, 10, 2, 30)
_TIMES = [
    _FIRST_TIME + timedelta(days=days, microseconds=microseconds)
    for days in (0, 1, 21.9, 400, 2000)
    for microseconds in (0, 1, -700_000)
]
_FILE_NAMES = [
    *(
        f"{region}_{suffix}.csv"
        for region in "abcdef"
        for suffix in ("CoverCrop_Full", "Tillage_Full")
    ),
    "a_Tillage_Full (2).csv.bak",
    "_CoverCrop_Full.csv",
    ".x: 50%+[1]_Tillage_Full.csv.gz",
    "é %41+*{x}_CoverCrop_Full_Tillage_Full",
    "g_tillage_full.csv",
    "year=2020/h_Tillage_Full.csv",
    "i_CoverCrop_Full/i_CoverCrop_Full.csv",
    "../j_Tillage_Full.csv",
]


class _RandomDataGenerator(random.Random):
    def pick(self, values: tuple[Sequence, Sequence], odd: float = 0.12):
        typical, corrupted = values
        return self.choice(corrupted if self.random() < odd else typical)

    def watershed_row(self) -> dict:
        return {
            "huc8": self.pick(_CODES),
            "huc8_name": self.pick(_NAMES),
            "crop": self.pick(_CROPS),
            "winter_cover": self.pick(_COVERS),
            "tillage_method": self.pick(_TILLAGES),
            "year": self.pick(_YEARS),
            "area_acres": self.pick(_AREAS),
            "lod_map_acres": self.pick(_MILLIONS),
            "pct_of_row_crop_acres": self.pick(_PERCENTS),
        }

    def watershed_rows(self) -> list[dict]:
        files = [
            [self.watershed_row() for _ in range(size)] for size in (400, 300, 60, 3, 1)
        ]
        files += [files[2][::-1], files[2], files[3] * 2, files[4]]
        export_times = [self.sample(_TIMES, 2) for _ in files]
        return [
            {
                **row,
                "source_file": f"{file_index}.csv",
                "exported_at": self.choice(export_times[file_index]),
            }
            for file_index, rows in enumerate(files)
            for row in rows
        ]

    def district_row(self) -> dict:
        percent_columns = ("pct_of_row_crop_acres", "pct_of_crop_acres")
        return {
            **self.watershed_row(),
            "crd_name": self.pick((["North", "South", "West"], [None, "NA", "north "])),
            "area_acres": self.pick(
                (["0.03M", "0.011M", "0.07M"], _MILLIONS[1]), odd=0.03
            ),
            "lod_map_acres": self.pick((["1.7M"], _MILLIONS[1]), odd=0.03),
            **dict.fromkeys(
                percent_columns, self.pick((["1.31%", "2.57%"], _PERCENTS[1]), odd=0.03)
            ),
            "cover_crop_percent": self.pick(_PERCENTS),
            "tillage_percent": self.pick(_PERCENTS),
        }

    def cost_share_row(self) -> dict:
        huc8 = self.pick((_CODES[0][1:], [*_CODES[1], "99999999"]))
        return {
            "record_id": self.randrange(150),
            "practice_name": self.pick(_PRACTICES, odd=0.25),
            "huc12_code": huc8 and huc8 + self.pick((["0101", "0102"], ["", "0101.0"])),
            "applied_year": self.pick((range(2009, 2019), [None])),
            "applied_amount_total": self.pick(_AREAS),
            "recorded_at": self.choice(_TIMES[::4]),
        }

    def export_text(self) -> str:
        headers = [*TILLAGE_HEADER.split(","), "Winter Cover", "Remark", "Year", "crop"]
        headers = self.sample(headers, len(headers) - self.randrange(2))
        padding = self.choice(["{}", "{}", " {}\t"])
        records = [headers]
        for _ in range(40):
            row = self.watershed_row()
            values = [row.get(header.lower().replace(" ", "_")) for header in headers]
            dirty_values = [
                "n/a",
                "2017-18",
                "12 ac",
                "1e2",
                "+.5",
                "NaN",
                "1d",
                "20170",
            ]
            fields = [
                self.pick((["" if v is None else v], dirty_values), odd=0.04)
                for v in values
            ]
            records.append(
                self.pick(([fields], [headers, fields[:3], [*fields, "x"], [], [""]]))
            )
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerows(
            [padding.format(field) for field in record] for record in records
        )
        prefix = self.choice(["", "\ufeff", line_end])
        suffix = self.choice(["", "\n", "\n  \n"])
        return prefix + buffer.getvalue().removesuffix(line_end) + suffix


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with low-cardinality keys so that data quality issues co-occur."""
    rng = _RandomDataGenerator(seed)
    texts = {name: rng.export_text() for name in _FILE_NAMES}
    texts |= {
        "empty_Tillage_Full.csv": "",
        "bare_Tillage_Full.csv": TILLAGE_HEADER,
        "notes": "x",
    }
    return {
        schemas.WATERSHED_COVER.name: rng.watershed_rows(),
        schemas.WATERSHED_TILLAGE.name: rng.watershed_rows(),
        schemas.DISTRICT_COVER.name: [rng.district_row() for _ in range(300)],
        schemas.DISTRICT_TILLAGE.name: [rng.district_row() for _ in range(500)],
        schemas.STATE_COVER.name: [rng.district_row() for _ in range(30)],
        schemas.STATE_TILLAGE.name: [rng.district_row() for _ in range(90)],
        schemas.COST_SHARE.name: [rng.cost_share_row() for _ in range(400)],
        schemas.EXPORT_FILES.name: [
            {
                "file_path": name,
                "modified_at": rng.choice(_TIMES[:3]),
                "file_text": text,
            }
            for name, text in texts.items()
        ],
    }
