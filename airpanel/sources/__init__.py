"""Sources: the stored tables, uploaded CSV lines and generated stand-in readings."""
