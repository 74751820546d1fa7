"""Models of listening behaviour. Predictive models are backtested on the latest days and compared with a baseline."""
