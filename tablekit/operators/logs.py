"""Web server request logs: one row per line ``(log_file, line_no, value)``.

Request lines read
``[<time>] [<logger>:<n>] <LEVEL>: 请求: <url>, method: <m>, 执行时间: <seconds>, 进程信息: <host>-<pid>``
with an optional ``, 出现错误: <error>`` at the end; timing-only lines read
``INFO:root:request during: <seconds>``. Error lines are followed by traceback lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.timezones import local_to_utc
from tablekit.operators.ordered import last_flagged

# Field labels of a request line: request, duration, process and error.
URL_LABEL = "请求: "
METHOD_SEP = ", method: "
DURATION_SEP = ", 执行时间: "
PROCESS_SEP = ", 进程信息: "
ERROR_SEP = ", 出现错误: "

TIME = "\\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\\]"
REQUEST = (
    "(?s)^" + TIME + " \\[[^\\]]*:[0-9]+\\] ([A-Za-z]+): " + URL_LABEL
    + "(.*?)" + METHOD_SEP + "(.*?)" + DURATION_SEP + "(.*?)" + PROCESS_SEP
    + "(.*?)(" + ERROR_SEP + "(.*))?\\z"
)
TIMING_ONLY = "(?s)^INFO:root:request during: (.*)\\z"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
# Lines that end a traceback: empty, or starting with one of these prefixes.
TRACEBACK_STOPS = ("[", "INFO:", "WARNING:", "ERROR:")
# Lines per chunk when following traceback runs through long log files.
LINE_CHUNK = 100_000


def _duration(text):
    return F.when(text.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"), text.try_cast("double"))


def _local_time(text):
    """A time without zone; null when the calendar has no such date. The session zone is UTC."""
    return F.try_to_timestamp(text, F.lit(TS_FORMAT)).cast("timestamp_ntz")


def parse_request_logs(lines: DataFrame) -> DataFrame:
    """One typed row per request line or timing-only line; other lines are skipped."""
    v = F.col("value")
    is_req = v.rlike(REQUEST)
    is_timing = v.rlike(TIMING_ONLY)

    def g(i):
        return F.regexp_extract(v, REQUEST, i)

    process = g(6)
    cut = F.length(process) - F.length(F.substring_index(process, "-", -1))
    url = g(3)
    req = lines.where(is_req).select(
        "log_file", "line_no",
        _local_time(g(1)).alias("ts"),
        g(2).alias("level"),
        url.alias("url"),
        F.substring_index(url, "?", 1).alias("path"),
        g(4).alias("method"),
        _duration(g(5)).alias("duration"),
        process.alias("_p"),
        cut.alias("_cut"),
        F.when(g(7) != "", g(8)).alias("error"),
    )
    req = req.select(
        "log_file", "line_no", "ts", "level", "url", "path", "method", "duration",
        F.when(F.instr("_p", "-") > 0, F.expr("substring(_p, 1, _cut - 1)")).alias("host"),
        F.when(F.instr("_p", "-") > 0, F.substring_index("_p", "-", -1).try_cast("int")).alias("pid"),
        "error",
    )
    timing = lines.where(is_timing & ~is_req).select(
        "log_file", "line_no",
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit("INFO").alias("level"),
        F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("method"),
        _duration(F.regexp_extract(v, TIMING_ONLY, 1)).alias("duration"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("int").alias("pid"),
        F.lit(None).cast("string").alias("error"),
    )
    return req.unionByName(timing)


def _timing_stats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("error").alias("errors"),
        F.max("duration").alias("max_duration"),
        F.min("duration").alias("min_duration"),
        F.avg("duration").alias("avg_duration"),
    )


def request_stats(requests: DataFrame) -> DataFrame:
    """Per path and method: requests, errors and duration statistics."""
    return _timing_stats(requests.where(F.col("path").isNotNull()), ["path", "method"])


def request_stats_by_process(requests: DataFrame) -> DataFrame:
    """Per host and process id: requests, errors, duration statistics and active period."""
    rows = requests.where(F.col("host").isNotNull())
    stats = rows.groupBy("host", "pid").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("error").alias("errors"),
        F.max("duration").alias("max_duration"),
        F.min("duration").alias("min_duration"),
        F.avg("duration").alias("avg_duration"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return stats


def request_error_traces(lines: DataFrame) -> DataFrame:
    """Each failed request with the traceback lines that follow it, joined by line feeds,
    their count and the exception type (text before the first ':' of the last line)."""
    v = F.col("value")
    stop = (v == "")
    for prefix in TRACEBACK_STOPS:
        stop = stop | v.startswith(prefix)
    anchored = last_flagged(
        lines, "log_file", F.floor(F.col("line_no") / LINE_CHUNK), "line_no", stop, "line_no", "_anchor"
    )
    trace_lines = anchored.where(~stop & F.col("_anchor").isNotNull())
    traces = trace_lines.groupBy("log_file", F.col("_anchor").alias("line_no")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_t")
    )
    errors = parse_request_logs(lines).where(F.col("error").isNotNull()).select("log_file", "line_no", "url", "error")
    joined = errors.join(traces, ["log_file", "line_no"], "left")
    texts = F.transform("_t", lambda x: x["value"])
    last_line = F.element_at(texts, -1)
    return joined.select(
        "log_file", "line_no", "url", "error",
        F.coalesce(F.size("_t"), F.lit(0)).cast("int").alias("traceback_lines"),
        F.array_join(texts, "\n").alias("traceback"),
        F.substring_index(last_line, ":", 1).alias("exception"),
    ).withColumn("traceback_lines", F.when(F.col("traceback").isNull(), 0).otherwise(F.col("traceback_lines")))


# Lines that carry a bracketed local time.
STAMPED = "^\\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\\]"


def normalize_log_timezones(lines: DataFrame, zone: str) -> DataFrame:
    """Local log times read as wall-clock times in ``zone`` and converted to UTC."""
    local = _local_time(F.regexp_extract("value", STAMPED, 1))
    stamped = lines.where(F.col("value").rlike(STAMPED)).select("log_file", "line_no", local.alias("local_time"))
    return stamped.select("log_file", "line_no", "local_time", local_to_utc(F.col("local_time"), zone).alias("utc_time"))
