"""Jobs that combine operators and write their results: parser, loader, charts, exports."""
