"""Pure DataFrame -> DataFrame steps. None of them reads or writes files."""
