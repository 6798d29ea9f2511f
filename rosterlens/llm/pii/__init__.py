"""PII detection and redaction using candidate extraction, boosted trees and calibrated thresholds."""
