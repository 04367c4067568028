"""Column groups, input schemas and Japanese CSV header mappings."""

LEVELS = ("level0", "level1", "level2", "level3", "level4", "level5")
CHAPTER_LABELS = ("section_no", "section_name", "chapter_no", "chapter_name")
MASTER_COLUMNS = (*CHAPTER_LABELS, "hs_code", *LEVELS, "unit2")
OUTLINE_CELLS = ("major", "minor", "name", "unit1", "unit2")

PERIOD_KEY = ("period_year", "period_month")
DATASET_PERIOD_KEY = ("dataset_id", *PERIOD_KEY)
PULL_KEY = (*DATASET_PERIOD_KEY, "pull_no")

FACT_COLUMNS = (
    "region",
    "country",
    "year",
    "month",
    "customs",
    *CHAPTER_LABELS,
    "hs_code",
    *LEVELS,
    "amount",
    "amount_unit",
    "quantity",
    "quantity_unit",
)

# Maps each observation column to its header in statistics API responses.
RESPONSE_HEADERS = {
    "hs_code": "cat01_code",
    "cat02_code": "cat02_code",
    "measure_label": "統計品目表の数量・金額",
    "customs": "税関",
    "country": "国",
    "time_code": "time_code",
    "year": "時間軸(年次)",
    "unit": "unit",
    "value": "value",
}

# Maps each column to its header in published masters, published facts and audit logs.
CSV_HEADERS = {
    "region": "地域",
    "country": "国",
    "year": "年",
    "month": "月",
    "customs": "税関",
    "section_no": "部数",
    "section_name": "部名",
    "chapter_no": "類数",
    "chapter_name": "類名",
    "hs_code": "HSコード",
    "level0": "大項目",
    "level1": "中項目",
    "level2": "小項目",
    "level3": "細項目",
    "level4": "微細項目",
    "level5": "項目",
    "unit2": "単位2",
    "amount": "金額",
    "amount_unit": "金額単位",
    "quantity": "数量",
    "quantity_unit": "数量単位",
    "column_name": "列",
    "check_name": "チェック項目",
    "n": "数",
}

# Header aliases accepted in place of column names in manually maintained lookup tables.
LOOKUP_HEADERS = {**CSV_HEADERS, "dataset_id": "statdataID", "category": "分類"}


def string_columns_ddl(*names: str) -> str:
    """Return a DDL schema that declares each name as a string column."""
    return ", ".join(f"`{name}` string" for name in names)


_OBSERVATION_FIELDS_DDL = (
    f"{string_columns_ddl(*RESPONSE_HEADERS)}, landed_at timestamp"
)

DATASET_PERIOD_SCHEMA = "dataset_id string, period_year int, period_month int"
PULL_SCHEMA = f"{DATASET_PERIOD_SCHEMA}, pull_no int"
FACT_SCHEMA = f"{DATASET_PERIOD_SCHEMA}, {string_columns_ddl(*FACT_COLUMNS)}"

INPUT_SCHEMAS = {
    "crawls": (
        "crawl_id bigint, edition_year int, edition_month int, "
        "first_chapter int, last_chapter int, started_at timestamp"
    ),
    "tariff_pages": (
        "page_id bigint, crawl_id bigint, url string, fetched_at timestamp, content binary"
    ),
    "drifted_pages": "page_id bigint, url string, fetched_at timestamp, content binary",
    "outline_rows": (
        "outline_id bigint, edition_year int, chapter string, row_no int, "
        + string_columns_ddl(*OUTLINE_CELLS)
    ),
    "chapters": f"ordinal bigint, {string_columns_ddl(*CHAPTER_LABELS)}",
    "hs_masters": f"edition_year int, {string_columns_ddl(*MASTER_COLUMNS)}",
    "master_drafts": (
        "draft_id bigint, edition_year int, saved_at timestamp, row_no int, "
        + string_columns_ddl(*MASTER_COLUMNS)
    ),
    "dataset_catalog": string_columns_ddl("dataset_id", "category", "year"),
    "month_codes": string_columns_ddl("month_key", "measure_codes"),
    "countries": string_columns_ddl("country", "region"),
    "stat_responses": (
        f"response_id bigint, {PULL_SCHEMA}, "
        "start_position bigint, fetched_at timestamp, body string"
    ),
    "observations": f"obs_id bigint, {DATASET_PERIOD_SCHEMA}, {_OBSERVATION_FIELDS_DDL}",
    "observation_revisions": f"obs_id bigint, {PULL_SCHEMA}, {_OBSERVATION_FIELDS_DDL}",
}
