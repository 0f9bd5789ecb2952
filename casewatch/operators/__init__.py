"""DataFrame -> DataFrame operators: cleaning, loading, series, rates,
profiling and source discovery."""
