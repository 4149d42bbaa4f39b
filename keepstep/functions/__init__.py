"""Column expressions that use only built-in Spark functions and work in any time zone and ANSI mode."""
