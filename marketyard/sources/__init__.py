"""Reading export families: staged tables and raw files of six formats."""
