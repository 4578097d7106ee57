"""``python -m aqcast.llm QUERY --input FOLDER [--output FOLDER] [settings]``."""

from aqcast.cli import get_module_jobs, main
from aqcast.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
