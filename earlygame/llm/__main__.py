"""Run a corpus job from the command line: `python -m earlygame.llm JOB DATA_DIR [NAME=VALUE]`."""

from earlygame.__main__ import main
from earlygame.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
