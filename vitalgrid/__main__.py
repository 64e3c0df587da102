from vitalgrid.cli import main

main()
