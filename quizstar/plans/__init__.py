"""Jobs: warehouse loads, reports, data checks and models."""
