"""Run a corpus job from the command line: ``python -m boxwright.llm JOB DATA_DIR``."""

from boxwright.__main__ import main
from boxwright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
