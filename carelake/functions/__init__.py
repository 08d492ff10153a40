"""Column expressions whose meaning differs from Spark's defaults, plus shared
distributed building blocks (sized broadcasts, global ranking, keyed draws)."""
