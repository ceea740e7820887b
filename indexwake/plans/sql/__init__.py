"""DuckDB reference queries for the jobs, run against views named after the input tables.

The queries define each result as directly as possible, using range joins and cross joins where
that is clearest. They share no logic with the Spark jobs, and the tests compare the two. Each file
is named after its job, and ``$name`` placeholders expand to the contents of ``shared/name.sql``.
"""

from importlib.resources import files
from string import Template


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_job_sql(job_name: str) -> str:
    """Return a job's SQL with all shared fragments expanded."""
    template = Template(
        files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8").strip()
    )
    fragments = {
        name: get_job_sql(f"shared/{name}") for name in template.get_identifiers()
    }
    return template.substitute(fragments)
