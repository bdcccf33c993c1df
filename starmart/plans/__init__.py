"""Jobs that read and write entire zones: build phases, publishing, dashboard refresh and data exploration."""
