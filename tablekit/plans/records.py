"""Record management over the employee, department, job title and ledger tables:
lists, search, filters, paging, validation, changes, imports, exports and history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import codes
from tablekit.operators import history, imports, listing, records
from tablekit.session import configure_session, job_dir
from tablekit.sources import exports, storage
from tablekit.sources.sql import sql_query
from tablekit.sources.tables import read_table, table_path

UTC = dt.timezone.utc
# Save time used by the record-changing jobs.
NOW = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Reference date of the recent-birthday filter.
BIRTHDAY_AS_OF = dt.date(2025, 1, 1)
# Instant the history is reverted to.
REVERT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)
# The admin list's search query.
SEARCH_QUERY = "LI  engineering"

LISTING_COLUMNS = ("id", "name", "gender", "phone", "birthday", "department", "enable", "create_time")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, name)


def _with_department(spark, root) -> DataFrame:
    return listing.lookup_parent(
        _t(spark, root, "employee"), _t(spark, root, "department"), "department_id",
        label="name", alias="department",
    )


def employees_by_department_sql(spark: SparkSession, root: str, dept: int = 3,
                                enabled: bool = True) -> DataFrame:
    """Parameterised SQL over the employee table, parameters bound as typed values."""
    return sql_query(
        spark,
        "SELECT * FROM {employee} WHERE department_id = :dept AND enable = :enabled",
        {"dept": dept, "enabled": enabled},
        employee=_t(spark, root, "employee"),
    )


def export_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger as CSV and JSON lines once; return the CSV read back."""
    ws = job_dir(spark, "export_ledger", tables=[table_path(root, "ledger")])
    ledger = _t(spark, root, "ledger").select("id", "name", "type", "money", "create_date")
    exports.export_csv(ledger, f"{ws}/csv")
    exports.export_json(ledger, f"{ws}/json")
    schema = "id bigint, name string, type int, money decimal(9,2), create_date timestamp"
    return exports.read_csv_export(spark, f"{ws}/csv", schema)


def export_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger's current page, selected records, all records and header alone, each
    as a CSV file set with a header; return the exports read back."""
    ws = job_dir(spark, "export_scopes", tables=[table_path(root, "ledger")])
    ledger = _t(spark, root, "ledger")
    scopes = {
        "current": paginate_ledger(spark, root),
        "selected": select_by_keys(spark, root),
        "all": ledger,
        "header_only": ledger.limit(0),
    }
    schema = "id bigint, name string, type int, money decimal(9,2), create_date timestamp"
    back = []
    for scope, rows in scopes.items():
        exports.export_csv(rows.select("id", "name", "type", "money", "create_date"), f"{ws}/{scope}")
        back.append(exports.read_csv_export(spark, f"{ws}/{scope}", schema).select(F.lit(scope).alias("scope"), "*"))
    return reduce(DataFrame.unionAll, back)


def ledger_monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's monthly statement with its running balance."""
    return records.monthly_balance(_t(spark, root, "ledger"))


def import_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of every uploaded ledger import file against the ledger."""
    return imports.import_preview(_t(spark, root, "ledger"), _t(spark, root, "ledger_import"))


def import_upsert(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Apply the import files in batch order and publish the new ledger.

    Snapshots live under the job folder, named by the highest batch id they include.
    A run starts from the latest snapshot and applies only later batches, so a run
    after a stop resumes at the first batch not yet applied, and a rerun with no new
    batches changes nothing. A changed ledger table starts anew from its own records. Bad
    rows go to a rejection report per snapshot.

    A later batch may name an id that an earlier one gave to a record without an id. Both
    records stay: the earlier one gets another id, which ``renumbered`` lists per snapshot.
    """
    ws = job_dir(spark, "import_upsert", table_path(root, "ledger_import"), tables=[table_path(root, "ledger")])
    done = storage.snapshots(spark, f"{ws}/ledger")
    if done:
        base = spark.read.parquet(f"{ws}/ledger/snapshot={done[-1]}")
        applied = int(done[-1])
    else:
        base, applied = _t(spark, root, "ledger").select(*records.LEDGER.columns, F.lit(False).alias("issued")), None
    pending = _t(spark, root, "ledger_import")
    if applied is not None:
        pending = pending.where(F.col("batch_id") > applied)
    last = pending.agg(F.max("batch_id")).first()[0]
    if last is None:
        return base.drop("issued")
    name = f"{last:020d}"
    storage.write_once(imports.rejected_batches(pending), f"{ws}/rejected/snapshot={name}")
    moves = storage.write_snapshot(imports.clashing_ids(base, pending), f"{ws}/renumbered", name)
    base = imports.renumber(base, spark.read.schema("old_id bigint, new_id bigint").parquet(moves))
    path = storage.write_snapshot(imports.import_upsert(base, pending, now), f"{ws}/ledger", name)
    return spark.read.parquet(path).drop("issued")


def validate_employees(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the employee field rules, one row each."""
    return records.validate_rows(_t(spark, root, "employee"), records.employee_rules())


def employee_listing(spark: SparkSession, root: str) -> DataFrame:
    """Employees with their display columns and department name."""
    return _with_department(spark, root).select(*LISTING_COLUMNS)


def filter_equals(spark: SparkSession, root: str, column: str = "type", value=1) -> DataFrame:
    """Ledger records whose column equals a value."""
    return listing.filter_equals(_t(spark, root, "ledger"), **{column: value})


def recent_birthdays(spark: SparkSession, root: str, as_of: dt.date = BIRTHDAY_AS_OF) -> DataFrame:
    """Employees matching each preset of the recent-birthday filter."""
    emp = _t(spark, root, "employee")
    return listing.recent_by_presets(emp, "birthday", as_of).select("preset", "id", "name", "birthday")


def search_employees(spark: SparkSession, root: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Employees matching every search term in their name or department name."""
    rows = _with_department(spark, root)
    return listing.search_text(rows, query, ["name", "department"]).select("id", "name", "department")


def filter_date_parts(spark: SparkSession, root: str, year: int = 2024, month: int | None = 3,
                      day: int | None = None) -> DataFrame:
    """Employees created in a calendar year and month (UTC)."""
    emp = _t(spark, root, "employee")
    return listing.filter_date_parts(emp, "create_time", year, month, day).select("id", "name", "create_time")


LEDGER_CONDITIONS = [
    ("number", "money", ">=", Decimal("100.00")),
    ("number", "money", "<", Decimal("5000.00")),
    ("in", "type", [1]),
    ("date_range", "create_date", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC)),
    ("contains", "name", "travel"),
]


def filter_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Ledger records passing number, date-range, multi-select and substring filters."""
    return listing.filter_conditions(_t(spark, root, "ledger"), LEDGER_CONDITIONS)


def department_members(spark: SparkSession, root: str) -> DataFrame:
    """Each department with the sorted ids of its employees."""
    out = listing.nest_children(
        _t(spark, root, "department"), _t(spark, root, "employee"), "department_id",
        as_list="employee_ids",
    )
    return out.select("id", "name", "employee_ids", F.size("employee_ids").cast("long").alias("employees"))


# Ledger keys picked by a bulk action.
SELECTED_KEYS = [1, 2, 3, 10000000001, 999999999999]


def select_by_keys(spark: SparkSession, root: str, keys=SELECTED_KEYS) -> DataFrame:
    """Ledger records whose key is in the selection."""
    return listing.select_by_keys(_t(spark, root, "ledger"), keys)


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Employee foreign keys naming no department or job title."""
    return records.find_orphans(
        _t(spark, root, "employee"),
        {"department_id": _t(spark, root, "department"), "title_id": _t(spark, root, "job_title")},
    )


def delete_departments_set_null(spark: SparkSession, root: str, keys=(2, 3)) -> DataFrame:
    """Delete departments and clear them from their employees; both tables are written
    together as one snapshot. Returns the employee table after the change."""
    ws = job_dir(spark, "delete_departments_set_null", ",".join(map(str, keys)),
                 tables=[table_path(root, "department"), table_path(root, "employee")])
    dept, emp = records.delete_set_null(
        _t(spark, root, "department"), _t(spark, root, "employee"), "department_id", list(keys)
    )
    storage.write_tables_once({"department": dept, "employee": emp}, f"{ws}/snapshot")
    return spark.read.parquet(f"{ws}/snapshot/employee")


def date_drilldown(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Years, months of a year and days of a month with employee counts."""
    return listing.date_drilldown(_t(spark, root, "employee"), "create_time", year, month)


def count_matches(spark: SparkSession, root: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Matched and total counts of the employee search."""
    rows = _with_department(spark, root)
    return listing.count_matches(rows, listing.search_predicate(query, ["name", "department"]))


def paginate_ledger(spark: SparkSession, root: str, page: int = 3, per_page: int = 10) -> DataFrame:
    """Page 3 of the ledger by money descending, id descending as tie-breaker."""
    ledger = _t(spark, root, "ledger")
    return listing.paginate(ledger, page, per_page, order=["-money", "-id"]).select(
        "position", "id", "name", "type", "money", "create_date"
    )


def limit_offset_employees(spark: SparkSession, root: str, limit: int = 20, offset: int = 40) -> DataFrame:
    """Employees at places 41 to 60 by id."""
    emp = _t(spark, root, "employee")
    return listing.limit_offset(emp, ["id"], limit, offset).select(
        "position", "id", "name", "phone", "department_id"
    )


def employee_change_list(spark: SparkSession, root: str, query: str = "li", department_id: int = 3,
                         year: int = 2024, page: int = 1, per_page: int = 10) -> DataFrame:
    """The employee admin list: search, department filter and year drill-down, newest id
    first, one page, with matched and total counts on every row."""
    rows = _with_department(spark, root)
    match = (
        listing.search_predicate(query, ["name", "department"])
        & (F.col("department_id") == department_id)
        & listing.date_parts_predicate("create_time", year)
    )
    # The two counts come from one aggregation and are attached to the page as literals.
    matched, total = listing.count_matches(rows, match).first()
    page_rows = listing.paginate(rows.where(match), page, per_page, order=["-id"])
    return page_rows.select(
        "position", *LISTING_COLUMNS,
        F.lit(matched).cast("long").alias("matched"), F.lit(total).cast("long").alias("total"),
    )


def copy_employees(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Copy disabled employees of department 3 as new records; write the table with the
    copies appended and return the copies."""
    ws = job_dir(spark, "copy_employees", str(now), tables=[table_path(root, "employee")])
    emp = _t(spark, root, "employee")
    selection = (~F.col("enable")) & (F.col("department_id") == 3)
    copies = records.copy_rows(emp, selection, records.EMPLOYEE_COPY_COLUMNS, records.EMPLOYEE, now)
    storage.write_once(copies, f"{ws}/copies")
    written = spark.read.parquet(f"{ws}/copies")
    storage.write_once(
        emp.unionByName(written.drop("copied_from")), f"{ws}/employee"
    )
    return written.select("id", "copied_from", *records.EMPLOYEE.columns[1:])


def bulk_update_employees(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Clear dangling departments and disable those employees; write a new snapshot."""
    ws = job_dir(spark, "bulk_update_employees", str(now),
                 tables=[table_path(root, "employee"), table_path(root, "department")])
    emp = _t(spark, root, "employee")
    dept_ids = _t(spark, root, "department").select(F.col("id").alias("_dept"))
    flagged = emp.join(dept_ids, emp["department_id"] == dept_ids["_dept"], "left")
    dangling = F.col("department_id").isNotNull() & F.col("_dept").isNull()
    updated = records.bulk_update(
        flagged, dangling, {"department_id": F.lit(None), "enable": F.lit(False)},
        records.EMPLOYEE, now,
    ).select(*emp.columns)
    path = storage.write_snapshot(updated, f"{ws}/employee", "1")
    return spark.read.parquet(path)


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return history.revision_history(_t(spark, root, "employee_revisions"))


def history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Employee records that disagree with their version history."""
    return history.audit_history(_t(spark, root, "employee_revisions"), _t(spark, root, "employee"))


def revision_diff(spark: SparkSession, root: str) -> DataFrame:
    return history.revision_diff(_t(spark, root, "employee_revisions"))


def revert_as_of(spark: SparkSession, root: str, as_of: dt.datetime = REVERT_AS_OF) -> DataFrame:
    return history.revert_as_of(_t(spark, root, "employee_revisions"), as_of)


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Employees on record in each department at the start of every month (UTC), from the version history."""
    changes = _t(spark, root, "employee_revisions")
    month = lambda ts: F.date_trunc("month", ts)
    end = changes.agg(F.max("ts")).first()[0]
    asked = changes.groupBy("id").agg(F.min("ts").alias("first")).select("id", F.explode(F.sequence(
        month("first"), month(F.lit(end).cast("timestamp")), F.expr("interval 1 month"))).alias("month"))
    states = history.states_at(changes, asked, ["department_id"], at="month")
    return states.groupBy("month", "department_id").agg(F.count(F.lit(1)).alias("employees"))


def recover_deleted(spark: SparkSession, root: str) -> DataFrame:
    return history.recover_deleted(_t(spark, root, "employee_revisions"), _t(spark, root, "employee"))


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Employee genders and ledger types with their declared labels."""
    emp = codes.decode(
        _t(spark, root, "employee").select("id", F.col("gender").alias("code")), "code",
        codes.code_table(spark, codes.GENDER),
    )
    led = codes.decode(
        _t(spark, root, "ledger").select("id", F.col("type").alias("code")), "code",
        codes.code_table(spark, codes.LEDGER_TYPE),
    )
    cols = ["source", "id", "code", "label", "known"]
    return emp.withColumn("source", F.lit("employee")).select(*cols).unionByName(
        led.withColumn("source", F.lit("ledger")).select(*cols)
    )


def append_employees(spark: SparkSession, root: str, rows: DataFrame, now: dt.datetime = NOW,
                     source_as: str = "source_id") -> DataFrame:
    """Insert ``rows`` (partial employee records with a ``source_as`` column) under fresh
    ids above every employee id, revision id and revision number; write the employee
    table with them appended and return the inserted records."""
    ws = job_dir(spark, "append_employees", str(now),
                 tables=[table_path(root, "employee"), table_path(root, "employee_revisions")])
    emp = _t(spark, root, "employee")
    revs = _t(spark, root, "employee_revisions")
    reserved = [revs.select("id"), revs.select(F.col("revision_id").alias("id"))]
    new = records.append_rows(emp, rows, records.EMPLOYEE, now, reserved=reserved)
    storage.write_once(new, f"{ws}/inserted")
    inserted = spark.read.parquet(f"{ws}/inserted")
    storage.write_once(emp.unionByName(inserted.drop(source_as)), f"{ws}/employee")
    return inserted.select("id", source_as, *records.EMPLOYEE.columns[1:])


# Tables kept in their own databases; others live in the default database.
TABLE_ROUTES = {"ledger": "finance", "ledger_import": "finance", "employee": "staff", "department": "staff"}


def database_table_io(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger and employee tables to the databases their routes name (the job
    folder holds the database locations) and read the ledger back from its database."""
    from tablekit.sources import catalog

    ws = job_dir(spark, "database_table_io", root)
    suffix = ws.rsplit("/", 1)[-1]
    routes = {t: f"{db}_{suffix}" for t, db in TABLE_ROUTES.items()}
    locations = {db: f"{ws}/{db}.db" for db in (*routes.values(), catalog.DEFAULT_DATABASE)}
    for table in ("ledger", "employee", "job_title"):
        catalog.write_routed(_t(spark, root, table), table, routes, locations=locations)
    return catalog.read_routed(spark, "ledger", routes)
