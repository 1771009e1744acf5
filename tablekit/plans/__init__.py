"""End-to-end jobs. Each takes a session and the folder holding the named input tables,
runs the work on Spark and returns the result as a DataFrame. Jobs that publish tables
write them once under the session's shared folder (see ``tablekit.session.job_dir``), so
a rerun over the same input changes nothing."""
