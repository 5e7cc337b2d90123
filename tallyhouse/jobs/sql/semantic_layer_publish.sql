FROM alerts_summary
