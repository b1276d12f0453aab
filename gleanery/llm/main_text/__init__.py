"""Extract the main text of a web page by classifying its DOM nodes with gradient-boosted trees."""
