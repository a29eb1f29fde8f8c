"""Jobs and reports that wire sources to operators."""
