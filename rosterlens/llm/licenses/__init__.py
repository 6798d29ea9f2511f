"""Licence detection by sentence matching."""
