"""Reports and jobs, each a Spark plan over the input tables or the marts."""
