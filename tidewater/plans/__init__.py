"""Jobs that read the named tables from a folder and return their result, plus reference SQL for tests."""
