"""Reference implementations, in plain DuckDB SQL, of the exact corpus jobs with their default arguments."""

from pathlib import Path


def get_specification(job: str) -> str:
    """Return the reference SQL for the named job. It is written to be obviously correct rather than fast."""
    return (Path(__file__).parent / "sql" / f"{job}.sql").read_text("utf-8")
