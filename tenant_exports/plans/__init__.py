"""Jobs and reports composed from the operators."""

from pathlib import Path


def plain_sql(name: str) -> str:
    """The plain-SQL statement of a job, kept beside its code as ``<name>.sql``.

    It states what the job returns over the same tables registered as views
    and serves as an independent check of the DataFrame plan.
    """
    return (Path(__file__).parent / f"{name}.sql").read_text()
