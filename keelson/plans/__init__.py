"""Jobs and reports built from the operators, one function per job."""
