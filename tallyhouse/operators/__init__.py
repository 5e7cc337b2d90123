"""Reusable DataFrame-to-DataFrame operators. They read no files and are independent of any specific report."""
