"""carelake: Spark jobs for clinic operations data.

Reports on compliance, medication, cohorts, engagement and lost capacity;
integrity checks; table loads and layouts; synthetic data generation; and
streaming monitors, all built from Spark's DataFrame operators.
"""

__version__ = "0.1.0"
