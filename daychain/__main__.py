"""Run a job with ``python -m daychain`` or ``spark-submit``."""

from daychain.cli import main

if __name__ == "__main__":
    main()
