"""The models: staging, enrichment, marts, data checks, audits, reports and builds."""
