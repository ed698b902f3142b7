"""Readers and flatteners for landed football data: season files, API feeds, news pages."""
