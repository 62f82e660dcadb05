"""Column names, schemas and rename maps shared by all jobs.

Every extract column is a nullable string, as delivered by the source system.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of the flat extract, in catalog order.
EXTRACT_COLUMNS = [
    "physical_instance_path",
    "ref_id",
    "refinst_e_id_physique_aplt",
    "filter_name",
    "ref_e_ref_externe",
    "ref_e_description_uk",
    "ref_e_name",
    "refinst_id",
    "refinst_e_gen_prt_cod",
    "refinst_e_proposed",
    "refinst_e_inheritedconfig",
    "refinst_e_localconfig",
    "refinst_e_arch_zone",
    "ref_revisionindex",
    "ref_e_sts_s",
    "ref_maturity",
    "refinst_e_gel",
    "refinst_timemodified",
    "ref_v_custodiscipline",
    "ref_e_gfe",
    "refinst_e_parenttype",
    "family_name",
    "body_name",
    "timestamp_extraction",
]

EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS])

PATH = "physical_instance_path"
REF_ID = "ref_id"
CODE = "ref_e_gfe"
DISCIPLINE = "ref_v_custodiscipline"
PARENT_TYPE = "refinst_e_parenttype"
EXT_REF = "ref_e_ref_externe"
ZONE = "refinst_e_arch_zone"
TS_TEXT = "timestamp_extraction"
INHERITED_CONFIG = "refinst_e_inheritedconfig"
LOCAL_CONFIG = "refinst_e_localconfig"

# The scope of one extraction run, without its time.
SCOPE_COLUMNS = ["filter_name", "family_name", "body_name"]

# The 21 columns the parts job reads, in its projection order (the first 21 extract columns).
NODE_COLUMNS = EXTRACT_COLUMNS[:21]

# Perimeter output.
PERIMETER_RENAMES = {
    "filter_name": "filterName",
    "family_name": "familyName",
    "body_name": "bodyName",
}
PERIMETER_SCHEMA = T.StructType(
    [
        T.StructField("filterName", T.StringType(), True),
        T.StructField("familyName", T.StringType(), True),
        T.StructField("bodyName", T.StringType(), True),
        T.StructField("timestampExtraction", T.TimestampType(), True),
        T.StructField("processingTime", T.TimestampType(), True),
    ]
)

# Parts output: published name -> source column (None for computed columns), in output order.
PARTS_SOURCES = [
    ("id", "physical_instance_path"),
    ("reference", "ref_id"),
    ("refinstEIidPhysiqueAplt", "refinst_e_id_physique_aplt"),
    ("extReference", "ref_e_ref_externe"),
    ("enDesignation", "ref_e_description_uk"),
    ("frDesignation", "ref_e_name"),
    ("instance", "refinst_id"),
    ("PG", "refinst_e_gen_prt_cod"),
    ("milestone", "refinst_e_proposed"),
    ("inheritedConfiguration", "refinst_e_inheritedconfig"),
    ("localConfiguration", "refinst_e_localconfig"),
    ("architectureZone", "refinst_e_arch_zone"),
    ("version", "ref_revisionindex"),
    ("partStatus", "ref_e_sts_s"),
    ("maturity", "ref_maturity"),
    ("gel", "refinst_e_gel"),
    ("lastUpdate", "refinst_timemodified"),
    ("refVCustodiscipline", "ref_v_custodiscipline"),
    ("refinstEParenttype", "refinst_e_parenttype"),
    ("GFE", None),
    ("ociInd", None),
    ("processingDate", None),
]
PARTS_COLUMNS = [name for name, _ in PARTS_SOURCES]
PARTS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PARTS_COLUMNS])

# The configuration banner removed from both configuration texts.
CONFIG_BANNER = "=== CONFIGURATION ==="

# Disciplines that make a part a target, and parent types that exclude it.
TARGET_DISCIPLINES = ("OCI", "IND")
# Sentinels: an empty parent type (roots) and the placeholder part id.
EMPTY_PARENT_TYPE = ""
PLACEHOLDER_REF_ID = "x"

# Width of a part id: the lookup key of a path segment is its first KEY_WIDTH characters.
KEY_WIDTH = 10
PATH_SEP = "/"


def ddl(schema: T.StructType) -> str:
    """Column list of a StructType as DDL text, e.g. ``a STRING, b TIMESTAMP``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
