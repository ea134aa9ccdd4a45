from hoistway.cli import main

main()
