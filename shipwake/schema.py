"""Fixed names and shapes shared by every job.

Holds the canonical observation columns, the spelling table that maps
log-file header names onto them, the variable groups of the coverage
graph and the JSON schemas of the archive documents.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 canonical observation columns, in table order.
CANONICAL_COLUMNS = [
    "date", "hour", "lat", "lon", "course", "distance",
    "wind_dir_mag", "wind_dir_true", "wind_kts", "baro",
    "temp_dry", "temp_wet", "temp_water", "weather", "clouds",
    "cloud_amount", "clear_sky", "note", "url_w",
    "orig_lat", "orig_lon", "orig_course",
    "ice_log", "ice_1", "ice_2", "ice_index", "ice_terms",
    "people", "flora_fauna", "animals",
]

# Header spellings found in the log files and the canonical column each
# one means (47 names). Matching is exact: case and a leading space count.
SOURCE_COLUMN_MAP = {
    "YYYYMMDD": "date",
    "Hour": "hour",
    "Lat": "lat",
    "Long": "lon",
    "Course": "course",
    " Course": "course",
    "Distance": "distance",
    "DirM": "wind_dir_mag",
    "DirT": "wind_dir_true",
    "Dir": "wind_dir_mag",
    "Kts": "wind_kts",
    "Baro": "baro",
    "Dry": "temp_dry",
    "Wet": "temp_wet",
    "Water": "temp_water",
    "SeaT": "temp_water",
    "Sea": "temp_water",
    "Weather": "weather",
    "Clouds": "clouds",
    "Amount": "cloud_amount",
    "Clear": "clear_sky",
    "Note": "note",
    "URL_W": "url_w",
    "Orig Lat": "orig_lat",
    "Orig_Lat": "orig_lat",
    "OrigLat": "orig_lat",
    "jOrig Lat": "orig_lat",
    "Orig Lon": "orig_lon",
    "Orig_Lon": "orig_lon",
    "OrigLon": "orig_lon",
    "Orig Long": "orig_lon",
    "Orig Course": "orig_course",
    "Orig_Course": "orig_course",
    "OrigCourse": "orig_course",
    " Orig Course": "orig_course",
    "Ice_Log": "ice_log",
    "Ice_1": "ice_1",
    "Ice_2": "ice_2",
    "Ice 1": "ice_1",
    "Ice 2": "ice_2",
    "Ice1": "ice_1",
    "Ice2": "ice_2",
    "Ice_Index": "ice_index",
    "Ice_Terms": "ice_terms",
    "People": "people",
    "Flora&Fauna": "flora_fauna",
    "Animals": "animals",
}

# Observation columns read as numbers by the cleaning step.
NUMERIC_COLUMNS = [
    "lat", "lon", "baro", "temp_dry", "temp_wet", "temp_water",
    "wind_kts", "cloud_amount", "clear_sky",
]

# Variable groups of the coverage graph, in display order, with the
# columns that make a row carry the group.
VARIABLE_GROUPS = [
    ("temp_air", ["temp_dry", "temp_wet"]),
    ("temp_water", ["temp_water"]),
    ("pressure", ["baro"]),
    ("wind", ["wind_kts", "wind_dir_true", "wind_dir_mag"]),
    ("clouds", ["clouds", "cloud_amount", "clear_sky"]),
    ("weather", ["weather"]),
    ("ice", ["ice_log", "ice_1", "ice_2", "ice_index", "ice_terms"]),
    ("people", ["people"]),
    ("fauna", ["flora_fauna", "animals"]),
]
VARIABLE_ORDER = [name for name, _ in VARIABLE_GROUPS]

# Catalog series that hold the ship log books.
SHIP_LOG_SERIES = (581208, 594258)

# Record group every catalog index row belongs to.
RECORD_GROUP = 24

# Default link prefix of an archive record page.
DEFAULT_RECORD_URL_PREFIX = "https://catalog.archives.gov/id/"

# Hits per page of a staged search result.
SEARCH_PAGE_SIZE = 100

# Coverage dates are read as a map so that a present-but-null logicalDate
# can be told apart from an absent one.
_DATE_PART = T.MapType(T.StringType(), T.StringType())

DIGITAL_OBJECT = T.StructType([
    T.StructField("objectUrl", T.StringType()),
    T.StructField("objectFilename", T.StringType()),
    T.StructField("objectType", T.StringType()),
])

# An archive description record, limited to the fields the jobs read.
RECORD = T.StructType([
    T.StructField("naId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ancestors", T.ArrayType(T.StructType([
        T.StructField("levelOfDescription", T.StringType()),
        T.StructField("naId", T.LongType()),
    ]))),
    T.StructField("coverageStartDate", _DATE_PART),
    T.StructField("coverageEndDate", _DATE_PART),
    T.StructField("physicalOccurrences", T.ArrayType(T.StructType([
        T.StructField("mediaOccurrences", T.ArrayType(T.StructType([
            T.StructField("containerId", T.StringType()),
        ]))),
    ]))),
    T.StructField("digitalObjects", T.ArrayType(DIGITAL_OBJECT)),
    T.StructField("levelOfDescription", T.StringType()),
    T.StructField("availableOnline", T.BooleanType()),
])

# One catalog export line.
CATALOG_LINE = T.StructType([T.StructField("record", RECORD)])

# The same line for loading whole exports: ids as text, whether written as numbers or quoted.
CATALOG_EXPORT_LINE = T.StructType([T.StructField("record", T.StructType([
    *(f for f in RECORD.fields if f.name not in ("naId", "ancestors", "physicalOccurrences")),
    T.StructField("naId", T.StringType()),
    T.StructField("ancestors", T.ArrayType(T.StructType([
        T.StructField("levelOfDescription", T.StringType()),
        T.StructField("naId", T.StringType()),
    ]))),
]))])

# One staged page of search results.
SEARCH_PAGE = T.StructType([
    T.StructField("body", T.StructType([
        T.StructField("hits", T.StructType([
            T.StructField("total", T.StructType([
                T.StructField("value", T.LongType()),
                T.StructField("relation", T.StringType()),
            ])),
            T.StructField("hits", T.ArrayType(T.StructType([
                T.StructField("_id", T.StringType()),
                T.StructField("_score", T.DoubleType()),
                T.StructField("_source", T.StructType([
                    T.StructField("record", RECORD),
                ])),
            ]))),
        ])),
    ])),
])
