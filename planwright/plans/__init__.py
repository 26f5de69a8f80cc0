"""Jobs over a folder of raw extracts, stored models, and reference SQL for tests."""
